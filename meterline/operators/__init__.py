"""Analytics operators: DataFrame -> DataFrame functions that compose with ``DataFrame.transform``."""
