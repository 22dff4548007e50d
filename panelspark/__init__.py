"""panelspark: panel-data analytics for municipal purchasing data on Spark.

The library turns messy exports (free-form amounts, locale-formatted numbers,
inconsistently spelled entity names, wide year tables) into an entity-by-year
panel, derives market shares, supplier loyalty and lag/volatility features, and
fits fixed- and random-effects panel regressions with a Hausman test.  Every
row-level step is a Spark DataFrame job; only matrices sized by the number of
regressors ever reach the driver.
"""

__version__ = "0.1.0"
