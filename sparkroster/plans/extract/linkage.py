"""Link flat export rows to employee records without relying on the exported id.

Two rows match if they agree on at least four of five fields. Exact matches have the highest
possible score and are resolved with one join. For the remaining rows, each *profile* (a struct of
the match fields) yields up to five *blocking keys*: the profile with one field set to null. These
rows match if and only if they share a key, so candidates are counted per block, not listed per row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.operators.joins import join_null_safe, join_salted, join_summary
from sparkroster.operators.records import with_department
from sparkroster.sources.storage import materialize, release
from sparkroster.sources.tables import read_table

MATCH_FIELDS = ("name", "age", "salary", "join_date", "department")


def link_records(extract: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each export row's `best_score`, the number of ids with it, and the id if unique.

    An id's score is the highest number of matching fields across its rows, and must be at least
    four. Text comparison ignores case and surrounding spaces; null, NaN and blank text never match.
    """
    reference = materialize(
        with_department(employees)
        .filter(F.isnotnull("id"))
        .select("id", *_comparison_columns()),
        "known",
    )
    exported = F.struct(F.col("id").alias("extract_id"), "name").alias("exported")
    exact_lookup = (
        reference.dropna()
        .groupBy(*MATCH_FIELDS)
        .agg(F.count_distinct("id").alias("ids"), _min_id())
    )
    joined = materialize(
        join_salted(
            extract.select(exported, *_comparison_columns()),
            exact_lookup,
            MATCH_FIELDS,
            "left",
        ),
        "export-rows",
    )
    exact_matches = joined.filter(F.isnotnull("ids")).select(
        "exported.*",
        *_match_result_columns(len(MATCH_FIELDS), F.col("ids"), F.col("least_id"))
    )
    unmatched = joined.filter(F.isnull("ids")).select("exported.*", _profile_struct())
    linked = _link_by_blocks(unmatched, reference.select("id", _profile_struct()))
    release(reference)
    return exact_matches.unionByName(linked).fillna({"best_count": 0})


def _link_by_blocks(rows: DataFrame, reference: DataFrame) -> DataFrame:
    """Link rows that have no exact match, replacing `profile` with the match result columns."""
    profiles = materialize(rows.select("profile").distinct(), "profiles")
    query_blocks = _explode_blocking_keys(profiles).drop("place")
    members = materialize(_find_block_members(query_blocks, reference), "block-members")

    block_sizes = members.groupBy("block").agg(F.count("*").alias("ids"), _min_id())
    block_match = F.struct("ids", "least_id", "block")
    matches = materialize(
        join_salted(query_blocks, block_sizes, ["block"])
        .groupBy("profile")
        .agg(F.sort_array(F.collect_list(block_match), asc=False).alias("hits"))
        .select(
            "profile",
            F.get("hits", 0).alias("best"),
            F.slice("hits", 2, 4).alias("others"),
        ),
        "hits",
    )
    best_count = F.col("best.ids") + F.nvl("further_ids", F.lit(0))
    results = matches.join(
        _count_ids_outside_largest_block(matches, members), "profile", "left"
    ).select(
        "profile",
        *_match_result_columns(
            len(MATCH_FIELDS) - 1, best_count, F.col("best.least_id")
        )
    )
    linked = join_summary(rows, results, ["profile"], "left")
    release(members, profiles, matches)
    return linked.drop("profile")


def _match_result_columns(score: int, ids: Column, min_id: Column) -> list[Column]:
    return [
        F.lit(score).alias("best_score"),
        ids.alias("best_count"),
        F.when(ids == 1, min_id).alias("matched_id"),
    ]


def _min_id() -> Column:
    return F.min("id").alias("least_id")


def _profile_struct() -> Column:
    return F.struct(*MATCH_FIELDS).alias("profile")


def _comparison_columns() -> list[Column]:
    """Return the normalized match fields, with NaN and blank text converted to null."""

    def normalize_text(column: str) -> Column:
        # This collation makes lowercasing independent of the cluster's locale.
        text = F.lower(F.collate(F.trim(F.col(column).cast("string")), "UNICODE"))
        return F.nullif(text.cast("binary").cast("string"), F.lit(""))

    numeric = {
        "age": F.col("age"),
        "salary": F.when(~F.isnan("salary"), F.col("salary") + 0.0),
    }
    return [
        (numeric[name] if name in numeric else normalize_text(name)).alias(name)
        for name in MATCH_FIELDS
    ]


def _explode_blocking_keys(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per blocking key (`block`), with the key's index (`place`)."""
    profile = F.col("profile")
    non_null_count = sum(profile[name].isNotNull().cast("int") for name in MATCH_FIELDS)
    schema = rows.schema["profile"].dataType
    masked = [
        profile.withField(name, F.lit(None).cast(schema[name].dataType))
        for name in MATCH_FIELDS
    ]
    blocking_keys = F.when(non_null_count == len(MATCH_FIELDS), F.array(*masked)).when(
        non_null_count == len(MATCH_FIELDS) - 1, F.array(profile)
    )
    return rows.select("*", F.posexplode(blocking_keys).alias("place", "block"))


def _find_block_members(query_blocks: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the distinct (`block`, `id`) pairs in `reference` for the queried blocks.

    Blocking keys are prefiltered by hash, so only the queried ones are shuffled in full. A hash
    collision lets an extra key through, but it matches no queried key in later joins.
    """
    block_hash = F.xxhash64("block").alias("digest")
    reference_hashes = _explode_blocking_keys(reference).select(
        "id", "place", block_hash
    )
    position_masks = (
        join_salted(
            reference_hashes,
            query_blocks.select(block_hash).distinct(),
            ["digest"],
            "left_semi",
        )
        .groupBy("id")
        .agg(F.bit_or(F.expr("shiftleft(1, place)")).alias("places"))
    )
    blocks = _explode_blocking_keys(join_salted(reference, position_masks, ["id"]))
    return (
        blocks.filter(F.getbit("places", "place") == 1).select("block", "id").distinct()
    )


def _count_ids_outside_largest_block(
    matches: DataFrame, members: DataFrame
) -> DataFrame:
    """Count the distinct ids in each profile's blocks that are not in its largest block.

    An id with multiple records can appear in multiple blocks, so block sizes cannot be summed.
    Only the smaller blocks are expanded, to avoid enumerating a large group of near-duplicates.
    """
    smaller_blocks = matches.select("profile", "best", F.inline("others"))
    candidates = join_null_safe(smaller_blocks, members, ["block"]).select(
        "profile", "best.block", "id"
    )
    return (
        candidates.join(members, ["block", "id"], "left_anti")
        .groupBy("profile")
        .agg(F.count_distinct("id").alias("further_ids"))
    )


def link_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each export row to an employee by name, age, salary, join date and department."""
    return link_records(
        read_table(spark, data_dir, "employee_extract"),
        read_table(spark, data_dir, "employees"),
    )
