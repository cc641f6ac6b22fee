"""Fragments for the DuckDB reference SQL kept beside each query.

DuckDB divides decimals as doubles, so a reference query that must round exactly
half up divides integers instead: money is first scaled to whole cents.
"""

from __future__ import annotations


def half_up(a: str, b: str, scale: int, precision: int = 20) -> str:
    """SQL for ``a / b`` rounded half away from zero to ``scale`` places, exactly.

    ``a`` and ``b`` must be integer expressions; the result is NULL when ``b`` is 0.
    """
    p = 10**scale
    unit = f"{1 / p:.{scale}f}"
    a_int = f"CAST(({a}) AS HUGEINT)"
    b_int = f"CAST(({b}) AS HUGEINT)"
    return (
        f"(CASE WHEN {b_int} = 0 THEN NULL ELSE CAST(CAST(sign({a_int}) * ((2 * abs({a_int}) * {p} + {b_int}) "
        f"// (2 * {b_int})) AS DECIMAL(38,0)) * CAST('{unit}' AS DECIMAL({scale + 1},{scale})) "
        f"AS DECIMAL({precision},{scale})) END)"
    )


def cents(expr: str) -> str:
    """A DECIMAL(…,2) money expression as whole cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"
