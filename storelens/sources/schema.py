"""Declared schemas of the store's eleven tables and of sign-ups and payments.

Types follow the store's data: identifiers are BIGINT, money is DECIMAL(10,2) and
times are timestamps without a time zone.  Columns listed here must be present with a
compatible type; any extra column is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TEXT = T.StringType()
MONEY = T.DecimalType(10, 2)
INT = T.IntegerType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "store_customer": _struct(
        ("customer_id", ID), ("first_name", TEXT), ("last_name", TEXT), ("company", TEXT),
        ("address", TEXT), ("city", TEXT), ("state", TEXT), ("country", TEXT),
        ("postal_code", TEXT), ("phone", TEXT), ("fax", TEXT), ("email", TEXT),
        ("support_rep_id", ID),
    ),
    "invoice": _struct(
        ("invoice_id", ID), ("customer_id", ID), ("invoice_date", TS), ("billing_address", TEXT),
        ("billing_city", TEXT), ("billing_state", TEXT), ("billing_country", TEXT),
        ("billing_postal_code", TEXT), ("total", MONEY),
    ),
    "invoice_line": _struct(
        ("invoice_line_id", ID), ("invoice_id", ID), ("track_id", ID), ("unit_price", MONEY),
        ("quantity", INT),
    ),
    "track": _struct(
        ("track_id", ID), ("name", TEXT), ("album_id", ID), ("media_type_id", ID), ("genre_id", ID),
        ("composer", TEXT), ("milliseconds", INT), ("bytes", ID), ("unit_price", MONEY),
    ),
    "album": _struct(("album_id", ID), ("title", TEXT), ("artist_id", ID)),
    "artist": _struct(("artist_id", ID), ("name", TEXT)),
    "genre": _struct(("genre_id", ID), ("name", TEXT)),
    "media_type": _struct(("media_type_id", ID), ("name", TEXT)),
    "employee": _struct(
        ("employee_id", ID), ("last_name", TEXT), ("first_name", TEXT), ("title", TEXT),
        ("reports_to", ID), ("birth_date", TS), ("hire_date", TS), ("city", TEXT), ("state", TEXT),
        ("country", TEXT), ("phone", TEXT), ("email", TEXT),
    ),
    "playlist": _struct(("playlist_id", ID), ("name", TEXT)),
    "playlist_track": _struct(("playlist_id", ID), ("track_id", ID)),
    "signup": _struct(
        ("customer_id", ID), ("signed_up_at", TS), ("channel", TEXT), ("birth_date", T.DateType()), ("gender", TEXT),
    ),
    "payment": _struct(
        ("payment_id", ID), ("invoice_id", ID), ("paid_at", TS), ("method", TEXT), ("amount", MONEY),
    ),
}

REQUIRED = ("store_customer", "invoice", "invoice_line", "track", "album", "artist")
OPTIONAL = ("genre", "media_type", "employee", "playlist", "playlist_track")
TABLES = REQUIRED + OPTIONAL
# Tables about accounts and money, which only the analyses that need them load.
ACCOUNT_TABLES = ("signup", "payment")

# The key of each table: its first column, or both columns of the membership table.
KEYS: dict[str, tuple[str, ...]] = {
    name: (("playlist_id", "track_id") if name == "playlist_track" else (schema.fields[0].name,))
    for name, schema in SCHEMAS.items()
}


class SchemaMismatch(ValueError):
    """A table is missing, or a declared column is absent or of an incompatible type."""


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored column can be read as the declared type without losing meaning."""
    if actual == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(actual, integral):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(actual, (T.ByteType, T.ShortType)):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(actual, T.DecimalType):
        return actual.scale == declared.scale and actual.precision <= declared.precision
    if isinstance(declared, T.TimestampNTZType) and isinstance(actual, T.DateType):
        return True
    return False


def check_columns(name: str, actual: T.StructType) -> None:
    """Raise ``SchemaMismatch`` naming the table and column that do not fit the declaration."""
    present = {f.name: f.dataType for f in actual.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in present:
            raise SchemaMismatch(f"table {name}: declared column {field.name} is missing")
        if not _compatible(present[field.name], field.dataType):
            raise SchemaMismatch(
                f"table {name}: column {field.name} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
