"""Standardise the spelling of free-text place names entered by hosts.

No gazetteer is needed: the spelling used by the most listings in a country is canonical. Spellings are first grouped
by a comparison key (the ``name`` column) that ignores case, accents, spacing and punctuation. A name is then mapped
to a more frequent name that dominates its neighbourhoods (the ``leader``), if one is an abbreviation or typo of the
other, or if there is evidence that it is an alias in another script. Each name is compared with one dominant name
per neighbourhood, which avoids an all-pairs comparison.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    length,
    levenshtein,
    like,
    lit,
    lower,
    lpad,
    max_by,
    regexp_replace,
    struct,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

from nightyield.operators.relational import first_per_key, lookup
from nightyield.operators.validation import require_columns
from nightyield.session import checkpoint

PLACE_COLUMNS = ("city", "state", "zipcode", "smart_location", "host_neighbourhood")

# Only these columns use fuzzy matching: a host may live anywhere, and neighbouring postcodes differ by one digit.
_REGION_COLUMNS = ("city", "state", "smart_location")
_NAME_KEYS = ["country", "field", "name"]
_AREA_KEYS = ["country", "field", "area"]
_SNAPSHOT_KEYS = ["id", "source_file"]

# Minimum share of a name's listings in the dominant name's neighbourhoods. Distinct places only overlap at borders.
_MIN_OVERLAP = 0.25
# A typo must be at least this many times rarer than the intended name.
_RARITY_FACTOR = 5
# Real places are localised, so a rare name found in this many of a dominant name's neighbourhoods is an alias of it.
_DISPERSION_THRESHOLD = 5

# Maps accented Latin letters to their ASCII base letters.
_ACCENT_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def _normalise_whitespace(text: Column) -> Column:
    """Normalise whitespace and comma spacing. Return null if the text has no letters or digits."""
    collapsed = regexp_replace(text, r"[\s\p{Z}]+", " ")
    return when(
        text.rlike(r"[\p{L}\p{N}]"), trim(regexp_replace(collapsed, " ?, ?", ", "))
    )


def _comparison_key(spelling: Column) -> Column:
    """Build a spelling's comparison key. Leading zeros are stripped, since spreadsheets drop them from postcodes."""
    folded = translate(
        lower(spelling),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return regexp_replace(folded, r"^0+(?=[0-9])|[^\p{L}\p{N}]", "")


def _is_variant(spelling_column: str, dominant_column: str) -> str:
    """Check whether two spellings may name the same place, using the text before any comma. Digits must match."""
    variant_text = substring_index(spelling_column, ",", 1)
    dominant_text = substring_index(dominant_column, ",", 1)
    variant_key = _comparison_key(variant_text)
    dominant_key = _comparison_key(dominant_text)

    def is_abbreviation(text: Column, short_key: Column, full_key: Column) -> Column:
        is_short = length(short_key).between(2, least(lit(3), length(full_key) / 2))
        is_subsequence = like(full_key, regexp_replace(short_key, "(.)", "$1%"))
        return is_short & is_subsequence & text.isin(upper(text), lower(text))

    is_rare = _RARITY_FACTOR * col("total") <= col("leader_total")
    is_typo = (
        (length(variant_key) >= 6)
        & (levenshtein(variant_key, dominant_key, threshold=1) >= 0)
        & is_rare
    )
    has_alias_evidence = col("witnessed") | (
        (col("areas") >= _DISPERSION_THRESHOLD) & is_rare
    )
    is_script_alias = (
        ~variant_key.rlike("[a-z]") & dominant_key.rlike("[a-z]") & has_alias_evidence
    )
    digits_match = regexp_replace(variant_key, r"\P{N}", "") == regexp_replace(
        dominant_key, r"\P{N}", ""
    )
    return digits_match & (
        is_abbreviation(variant_text, variant_key, dominant_key)
        | is_abbreviation(dominant_text, dominant_key, variant_key)
        | is_typo
        | is_script_alias
    )


def _normalise_places(listings: DataFrame) -> DataFrame:
    require_columns(
        listings,
        [*_SNAPSHOT_KEYS, "country", "neighbourhood_cleansed", *PLACE_COLUMNS],
        "listing snapshots",
    )
    deduplicated = listings.select(
        *_SNAPSHOT_KEYS, "country", "neighbourhood_cleansed", *PLACE_COLUMNS
    ).distinct()
    normalised = deduplicated.withColumns(
        {name: _normalise_whitespace(col(name)) for name in PLACE_COLUMNS}
    )
    # Strip state prefixes (``VRN 0700``) and spreadsheet decimals (``700.0``) from postcodes.
    postcode = regexp_replace(
        upper("zipcode"), r"^(?:\p{L}{2,} )?([0-9]+)(?:\.0+)?$", "$1"
    )
    return normalised.withColumns(
        {"zipcode": postcode, "country": coalesce("country", lit(""))}
    )


def _unpivot_places(places: DataFrame) -> DataFrame:
    """Unpivot to one row per listing, neighbourhood (``area``), ``field`` and ``spelling``, with its ``name`` key."""
    return (
        places.withColumnRenamed("neighbourhood_cleansed", "area")
        .unpivot(["id", "country", "area"], list(PLACE_COLUMNS), "field", "spelling")
        .filter(col("spelling").isNotNull())
        .distinct()
        .withColumn("name", _comparison_key(col("spelling")))
    )


def _find_cross_script_aliases(entries: DataFrame) -> DataFrame:
    """Pair each non-Latin name with every ``leader_name`` that one of its listings has also used."""
    names = entries.filter(col("field").isin(*_REGION_COLUMNS)).select(
        "id", *_NAME_KEYS
    )
    non_latin_names = lookup(names.filter(~col("name").rlike("[a-z]")))
    name_pairs = non_latin_names.join(
        names.withColumnRenamed("name", "leader_name"), ["id", "country", "field"]
    )
    return name_pairs.select(
        *_NAME_KEYS, "leader_name", lit(True).alias("witnessed")
    ).distinct()


def _aggregate_names(spellings: DataFrame) -> DataFrame:
    """Compute each name's listing count (``total``) and most common spelling (``usual``), zero-padding postcodes."""
    spelling = col("spelling")
    canonical = col("usual")
    is_mixed_case = ~spelling.isin(upper(spelling), lower(spelling))
    names = spellings.groupBy(*_NAME_KEYS).agg(
        max_by(
            spelling, struct("listings", length(spelling), is_mixed_case, spelling)
        ).alias("usual"),
        F.sum("listings").alias("total"),
    )
    is_numeric_postcode = (col("field") == "zipcode") & canonical.rlike("^[0-9]+$")
    widths = (
        names.filter(is_numeric_postcode)
        .groupBy("country", length(canonical).alias("width"))
        .agg(F.sum("total").alias("total"))
    )
    modal_widths = lookup(
        widths.groupBy("country").agg(
            max_by("width", struct("total", "width")).alias("width")
        )
    )
    padded = when(
        is_numeric_postcode & (length(canonical) < col("width")),
        lpad(canonical, col("width"), "0"),
    ).otherwise(canonical)
    return (
        names.join(modal_widths, "country", "left")
        .withColumn("usual", padded)
        .drop("width")
    )


def _resolve_variants(
    usage: DataFrame, names: DataFrame, script_aliases: DataFrame
) -> DataFrame:
    """Map each variant name to the canonical spelling of its dominant name (``leader``)."""
    region_usage = usage.filter(
        col("area").isNotNull() & col("field").isin(*_REGION_COLUMNS)
    )
    area_counts = (
        region_usage.groupBy(*_AREA_KEYS, "name")
        .agg(F.sum("listings").alias("listings"))
        .join(names, _NAME_KEYS)
    )
    total = col("total")
    dominant_names = first_per_key(
        area_counts, _AREA_KEYS, desc("listings"), total.desc(), "usual"
    )
    variants = (
        area_counts.join(
            dominant_names.select(
                *_AREA_KEYS, col("usual").alias("leader"), total.alias("leader_total")
            ),
            _AREA_KEYS,
        )
        .groupBy(*_NAME_KEYS, "usual", "total", "leader", "leader_total")
        .agg(F.sum("listings").alias("listings"), count("*").alias("areas"))
        .filter(
            (total < col("leader_total")) & (col("listings") >= _MIN_OVERLAP * total)
        )
        .withColumn("leader_name", _comparison_key(col("leader")))
        .join(script_aliases, [*_NAME_KEYS, "leader_name"], "left")
        .filter(_is_variant("usual", "leader"))
    )
    return first_per_key(
        variants, _NAME_KEYS, desc("listings"), desc("leader_total"), "leader"
    ).select(*_NAME_KEYS, "leader")


def _build_correction_lookup(places: DataFrame) -> DataFrame:
    entries = checkpoint(_unpivot_places(places))
    usage = checkpoint(
        entries.groupBy(*_AREA_KEYS, "spelling", "name").agg(
            count("*").alias("listings")
        )
    )
    spellings = usage.groupBy(*_NAME_KEYS, "spelling").agg(
        F.sum("listings").alias("listings")
    )
    names = lookup(_aggregate_names(spellings))
    return (
        spellings.join(names, _NAME_KEYS)
        .join(
            _resolve_variants(usage, names, _find_cross_script_aliases(entries)),
            _NAME_KEYS,
            "left",
        )
        .select(
            "country",
            "field",
            "spelling",
            coalesce("leader", "usual").alias("correction"),
            "listings",
        )
        .filter(col("spelling") != col("correction"))
    )


def get_spelling_corrections(listings: DataFrame) -> DataFrame:
    """Return every spelling that ``clean_place_names`` replaces, with its ``correction``, for manual review."""
    return _build_correction_lookup(_normalise_places(listings))


def clean_place_names(listings: DataFrame) -> DataFrame:
    """Return one row per listing and raw snapshot file, with standardised place names. Blank names become null."""
    places = checkpoint(_normalise_places(listings))
    corrections = lookup(_build_correction_lookup(places))
    for name in PLACE_COLUMNS:
        field_corrections = corrections.filter(col("field") == name).select(
            "country", col("spelling").alias(name), "correction"
        )
        joined = places.join(field_corrections, ["country", name], "left")
        places = joined.withColumn(name, coalesce("correction", name)).drop(
            "correction"
        )
    return places.select(*_SNAPSHOT_KEYS, *PLACE_COLUMNS)
