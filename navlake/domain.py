"""Keys and market conventions shared by all tables and jobs."""

from datetime import date

# A series is one fund's prices within one category. It has at most one row per calendar day, so
# its size is bounded by the date range regardless of table size.
SERIES_KEY = ["category", "fund"]
SERIES_DATE_KEY = ["category", "fund", "nav_date"]

# A cross-section is all funds of one category on one date. It grows with the number of funds.
CROSS_SECTION_KEY = ["category", "nav_date"]

CATEGORIES = ("hybrid", "bond", "equity", "index", "commodity", "qdii")

# Lengths of the trailing windows, in calendar days.
HORIZONS = (7, 30, 90, 180, 270, 366)
QUARTER_DAYS = 90
YEAR_DAYS = 366

# An initial load keeps only dates strictly after this one.
START_DATE = date(2015, 1, 1)

# Fund names with this marker are back-end-load share classes that duplicate another fund's prices.
BACK_END_LOAD_MARKER = "后端"

# Type code, catalog label and category. Money-market funds have no category and are never loaded.
FUND_TYPES = (
    (1, "混合型-偏股", "hybrid"),
    (2, "混合型-灵活", "hybrid"),
    (3, "混合型-偏债", "hybrid"),
    (4, "混合型-平衡", "hybrid"),
    (5, "债券型-中短债", "bond"),
    (6, "债券型-混合债", "bond"),
    (7, "债券型-长债", "bond"),
    (8, "债券型-可转债", "bond"),
    (9, "股票型", "equity"),
    (10, "指数型-股票", "index"),
    (11, "商品（不含QDII）", "commodity"),
    (12, "QDII", "qdii"),
    (13, "货币型", None),
)
