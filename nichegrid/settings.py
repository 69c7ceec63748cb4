"""Defaults shared by the jobs. Operators take them as parameters."""

START_YEAR = 2015
START_MONTH = "2015-01"

# Sampling every third daily grid is enough to estimate the monthly mean.
DAY_STRIDE = 3

# Valid range of sea-surface temperatures, in degrees Celsius.
SST_MIN = -2.5
SST_MAX = 40.0

# Grid precision labels used in documents for the 0.1-degree footprint grid and the legacy coarse grid.
FOOTPRINT_PRECISION = "0.1deg"
COARSE_PRECISION = 3

# Display groups in catalog order.
DISPLAY_GROUPS = ("cetacean", "shark", "seal", "fish", "seabird", "other")

# Maps taxonomy columns to their JSON keys, highest rank first.
TAXONOMY_RANKS = {
    "phylum_name": "phylum",
    "class_name": "class",
    "order_name": "order",
    "family_name": "family",
}
