"""The fund catalog: parsing its downloads, cleaning entries and comparing versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, max_by, row_number

from navlake.domain import BACK_END_LOAD_MARKER, SERIES_KEY
from navlake.functions.text import BYTE_ORDER_MARK, parse_json_array, string_literal

CATALOG_COLUMNS = ["fund", "fund_name", "fund_type"]

# The prefix of a catalog file, and the position of each field within an entry.
_ASSIGNMENT_PREFIX = "var r = "
_ENTRY_FIELDS = {"fund": 0, "fund_name": 2, "type_label": 3}


def _json_array_pattern(item_pattern: str) -> str:
    """Build a regex for a JSON array. It never backtracks, so a file of any length can match."""
    return rf"\s*+\[\s*+(?:{item_pattern}\s*+(?:,\s*+{item_pattern}\s*+)*+)?+\]\s*+"


# The JSON parser would coerce numbers and objects to strings, so validate the structure first.
_STRING_OR_NULL = r'(?:"(?:[^"\\]++|\\.)*+"|null)'
_CATALOG_FILE_PATTERN = rf"\A{BYTE_ORDER_MARK}?{_ASSIGNMENT_PREFIX}({_json_array_pattern(_json_array_pattern(_STRING_OR_NULL))});\s*+\z"


def get_latest_download(catalog_files: DataFrame) -> DataFrame:
    """Return the files from the latest download date."""
    latest_date = catalog_files.agg(F.max("fetched_on")).scalar()
    return catalog_files.filter(col("fetched_on") == latest_date)


def parse_catalog_entries(catalog_files: DataFrame, fund_types: DataFrame) -> DataFrame:
    """Parse every entry, adding its type code and a `verdict`: `kept` or the rejection reason.

    An unparseable file produces one row with `entry_no` -1.
    """
    entries_expr = parse_json_array(
        f"regexp_extract(payload, {string_literal(_CATALOG_FILE_PATTERN)}, 1)",
        "array<string>",
    )
    verdict_expr = f"""CASE
        WHEN entry_no < 0 THEN 'unreadable_file'
        WHEN fund IS NULL OR fund_name IS NULL OR type_label IS NULL THEN 'missing_field'
        WHEN fund_type IS NULL THEN 'unknown_type'
        WHEN contains(fund_name, {string_literal(BACK_END_LOAD_MARKER)}) THEN 'back_end'
        ELSE 'kept' END"""
    return (
        catalog_files.selectExpr(
            "file_id",
            "fetched_on",
            f"posexplode(coalesce({entries_expr}, array(NULL))) AS (at, entry)",
        )
        .selectExpr(
            "file_id",
            "fetched_on",
            "IF(entry IS NULL, -1, at) AS entry_no",
            *(
                f"get(entry, {position}) AS {name}"
                for name, position in _ENTRY_FIELDS.items()
            ),
        )
        .join(
            broadcast(fund_types.select("type_label", "fund_type")),
            "type_label",
            "left",
        )
        .withColumn("verdict", expr(verdict_expr))
    )


def clean_catalog(catalog_files: DataFrame, fund_types: DataFrame) -> DataFrame:
    """Return the distinct valid funds, names and type codes from the latest download."""
    entries = parse_catalog_entries(get_latest_download(catalog_files), fund_types)
    return entries.filter("verdict = 'kept'").select(*CATALOG_COLUMNS).distinct()


def audit_entries(catalog_files: DataFrame, fund_types: DataFrame) -> DataFrame:
    """Return every entry with its verdict, marking valid duplicates in a download as `repeat`."""
    entries = parse_catalog_entries(catalog_files, fund_types)
    # Aggregate first occurrences and join back on position to avoid skew from duplicate entries.
    first_occurrences = (
        entries.filter("verdict = 'kept'")
        .groupBy("fetched_on", *CATALOG_COLUMNS)
        .agg(expr("min(struct(file_id, entry_no)) AS place"))
        .selectExpr("place.*", "true AS is_first")
    )
    return entries.join(first_occurrences, ["file_id", "entry_no"], "left").selectExpr(
        "file_id",
        "entry_no",
        *_ENTRY_FIELDS,
        "IF(verdict = 'kept' AND is_first IS NULL, 'repeat', verdict) AS verdict",
    )


def with_category(catalog: DataFrame, fund_types: DataFrame) -> DataFrame:
    """Add each row's category, dropping rows whose fund type has none."""
    categories = fund_types.filter("category IS NOT NULL").select(
        "fund_type", "category"
    )
    return catalog.join(broadcast(categories), "fund_type")


def get_listed_series(catalog: DataFrame, fund_types: DataFrame) -> DataFrame:
    """Return the series to load prices for: the catalog's distinct category and fund pairs."""
    return with_category(catalog, fund_types).select(*SERIES_KEY).distinct()


def diff_catalogs(old: DataFrame, new: DataFrame, fund_types: DataFrame) -> DataFrame:
    """Classify funds as added, removed, retyped, renamed or unchanged, and flag category changes.

    A fund with several rows is compared by its lowest type, then its lowest name.
    """

    def prepare_snapshot(catalog: DataFrame, prefix: str) -> DataFrame:
        return (
            catalog.groupBy("fund")
            .agg(expr("min(struct(fund_type, fund_name)) AS lowest"))
            .select("fund", "lowest.*")
            .join(broadcast(fund_types), "fund_type", "left")
            .selectExpr(
                "fund",
                f"fund_name AS {prefix}_name",
                f"fund_type AS {prefix}_type",
                f"category AS {prefix}_category",
            )
        )

    joined = prepare_snapshot(old, "old").join(
        prepare_snapshot(new, "new"), "fund", "full"
    )
    return joined.selectExpr(
        "fund",
        "old_name",
        "old_type",
        "new_name",
        "new_type",
        """CASE WHEN old_type IS NULL THEN 'added'
            WHEN new_type IS NULL THEN 'removed'
            WHEN old_type != new_type THEN 'retyped'
            WHEN old_name != new_name THEN 'renamed'
            ELSE 'unchanged' END AS outcome""",
        """old_type IS NOT NULL AND new_type IS NOT NULL
            AND old_category IS DISTINCT FROM new_category AS moved""",
    )


def build_entry_history(catalog_files: DataFrame, fund_types: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per entry and run of consecutive downloads listing it.

    `valid_to` is the date of the first download without the entry, or null while it is still listed.
    """
    valid_entries = (
        parse_catalog_entries(catalog_files, fund_types)
        .filter("verdict = 'kept' AND fetched_on IS NOT NULL")
        .select("fetched_on", *CATALOG_COLUMNS)
        .distinct()
    )
    # Small enough to broadcast: one row per download date.
    downloads = (
        valid_entries.agg(expr("sort_array(collect_set(fetched_on)) AS dates"))
        .selectExpr("dates", "posexplode(dates) AS (download_no, fetched_on)")
        .selectExpr(
            "download_no", "fetched_on", "get(dates, download_no + 1) AS next_download"
        )
    )
    occurrence_no = row_number().over(
        Window.partitionBy(*CATALOG_COLUMNS).orderBy("download_no")
    )
    return (
        valid_entries.join(broadcast(downloads), "fetched_on")
        .withColumn("run", col("download_no") - occurrence_no)
        .groupBy(*CATALOG_COLUMNS, "run")
        .agg(
            F.min("fetched_on").alias("valid_from"),
            max_by("next_download", "download_no").alias("valid_to"),
            count("*").alias("n_downloads"),
        )
        .drop("run")
    )
