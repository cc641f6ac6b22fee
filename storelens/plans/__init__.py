"""The store's analyses and jobs.

Every analysis takes a ``Store`` first and returns a lazy DataFrame.  Each module also
offers ``run_<name>(spark, location)`` entry points that load the store from
``location`` and run the analysis with its standard parameters.
"""
