"""DataFrame -> DataFrame operators.  None of them collects data to the driver except the bounded
lookups documented in :mod:`tagscope.operators.lookups`."""
