"""lavoura: a Spark lakehouse for Brazilian agricultural open data.

Raw landed extracts (crop surveys, prices, climate-risk zoning, weather,
vegetation indices, seeds, varieties, pesticides and fertiliser sites) are
cleaned, validated and resolved against crop and municipality dimensions
into a Parquet star schema; listings and cross-source reports are computed
over every key in one Spark job.
"""

__version__ = "0.1.0"
