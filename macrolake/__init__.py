"""macrolake: Spark-native analytics for economic time series and weighted survey microdata.

Every operator is a ``DataFrame -> DataFrame`` function that handles any number of
entities (countries, regions, vintages, model runs) in one Spark plan.  Jobs in
``macrolake.plans`` read the raw landing tables from a folder and return DataFrames;
writers in ``macrolake.sinks`` persist them.
"""

__version__ = "0.1.0"
