"""Mix sources to target weights in fixed-size blocks of words, using only Spark SQL.

1. Each source's documents are concatenated and split into blocks.
2. For every output shard, the number of slots per source is sampled from a multinomial conditioned
   on each source's total, so individual shards vary randomly but the overall mix is exact.
3. A source's n-th slot is mapped through a pseudorandom permutation of its block indices, a new one
   for each pass over the source, and the blocks are joined to the slots by index.

All randomness comes from seeded hashes, so reruns and task retries are deterministic on any cluster.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from navlake.llm.frames import (
    null_safe_join,
    hint_shuffle_hash,
    save,
    with_offsets,
    words,
)

DOCUMENT_KEY = ["doc_id", "source"]

_SHUFFLE_ROUNDS = 48
_SECTION_BITS = 12
_DRAWS_PER_ROW = 4096
_DRAWS_PER_TASK = 1 << 19


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that holds only ids and counts. No text is shuffled until it is requested.

    `documents` has `doc_id`, `source`, `size`, `source_size` and `target`. `pieces` maps word
    ranges to output positions: `shard`, `slot`, `place` (offset in the block), `doc_id`, `source`,
    `first_word` and `n_words`.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return `documents` with `taken`, the number of words sampled from each, including repeats."""
        word_counts = self.pieces.groupBy(*DOCUMENT_KEY).agg(
            F.sum("n_words").alias("taken")
        )
        return null_safe_join(self.documents, word_counts, DOCUMENT_KEY, "left").fillna(
            {"taken": 0}
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the training blocks, with columns `shard`, `slot`, `source` and `words`.

        Every block is full except the last one of each pass over a source.
        """
        doc_words = _select_with_document_key(
            docs, words(col("text")).alias("words")
        ).groupBy(*DOCUMENT_KEY)
        doc_words = doc_words.agg(
            expr("flatten(sort_array(collect_list(words))) AS words")
        )
        doc_slices = self.pieces.groupBy(*DOCUMENT_KEY).agg(
            expr(
                "collect_list(struct(shard, slot, place, first_word, n_words)) AS cuts"
            )
        )
        slice_sql = (
            "transform(sequence(first_word, first_word + n_words - 1), at -> words[at])"
        )
        return (
            null_safe_join(doc_words, doc_slices, DOCUMENT_KEY)
            .selectExpr("source", "words", "inline(cuts)")
            .selectExpr("shard", "slot", "source", "place", f"{slice_sql} AS words")
            .groupBy("shard", "slot", "source")
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(place, words))).words) AS words"
                )
            )
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Round the mix to whole rows of `docs`, repeating each row as often as it is sampled.

        A source's final, partial pass selects the documents with the highest block coverage until
        the target is met to within half a document.
        """
        coverage = save(
            self.taken()
            .filter("size > 0")
            .selectExpr("*", "floor(round(target) / source_size) AS passes")
            .selectExpr(
                *DOCUMENT_KEY,
                "size",
                "passes",
                "round(target) - passes * source_size AS remainder",
                "floor(16 * (passes + 1 - taken / size)) AS shortfall",
                "xxhash64(doc_id) AS lot",
            )
        )
        section = shiftleft("shortfall", _SECTION_BITS) + _hash_section("lot")
        ranked = with_offsets(coverage, "size", ["lot", "doc_id"], section, ["source"])
        copy_counts = ranked.selectExpr(
            *DOCUMENT_KEY,
            "CAST(passes + IF(offset + size / 2 <= remainder, 1, 0) AS INT) AS copies",
        )
        copy_counts = hint_shuffle_hash(save(copy_counts.filter("copies > 0")))
        join_condition = [
            docs[name].eqNullSafe(copy_counts[name]) for name in DOCUMENT_KEY
        ]
        repeated = docs.join(copy_counts, join_condition).select(
            struct(docs["*"]).alias("row"),
            explode(array_repeat(lit(0), copy_counts.copies)),
        )
        return repeated.select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    fraction: float = 1.0,
    max_passes: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `fraction` times the total word count of `docs` (`doc_id`, `source`, `text`).

    `weights` is either a mapping from source to weight (default 0) or a list that is assigned
    round-robin to the sources in code point order. Each target is capped at `max_passes` times the
    source size, and the excess is redistributed by weight. Each source contributes exactly its
    target, rounded to the nearest word.

    A null source is a separate source that sorts last, and a null id is treated as a regular id.
    Rows with the same id and source form one document. A null or empty text has size 0 and is
    never sampled. Only the sources table, one small row per source, is processed by a single task.
    """
    doc_sizes = save(
        _select_with_document_key(docs, F.size(words(col("text"))).alias("size"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("size").alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_capped_targets(
        sources.withColumn("weight", _source_weight(weights)), fraction, max_passes
    )
    quotas = save(_with_quotas(sources, block_words))
    slot_counts = count_shard_slots(quotas, shard_blocks, seed)
    # Force a sort-merge join: the draws explode from few rows, so Spark would wrongly broadcast them.
    pieces = null_safe_join(
        _sample_blocks(slot_counts, quotas, block_words, seed).hint("merge"),
        _pack_documents(doc_sizes, block_words, seed),
        ["source", "block"],
    )
    return MixPlan(
        null_safe_join(
            doc_sizes, quotas.select("source", "source_size", "target"), ["source"]
        ),
        pieces.filter("place < wanted").selectExpr(
            "shard",
            "slot",
            "place",
            *DOCUMENT_KEY,
            "first_word",
            "least(held, wanted - place) n_words",
        ),
    )


def with_capped_targets(
    sources: DataFrame, fraction: float, max_passes: int
) -> DataFrame:
    """Add each source's `target`, given its `source_size` and `weight`.

    Uses water-filling: sources reach their caps in order of size / weight. Capping the first k and
    splitting the remaining budget gives a level in words per unit of weight, and the maximum over
    all k is the final level.
    """
    window_prefix = "ORDER BY try_divide(source_size, weight), source ROWS BETWEEN"
    capped_words = f"coalesce(sum(cap) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    capped_weight = f"coalesce(sum(weight) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    budget = f"{fraction}D * sum(source_size) OVER ()"
    return (
        sources.selectExpr("*", f"IF(weight > 0, {max_passes} * source_size, 0) AS cap")
        .selectExpr(
            "*",
            f"try_divide({budget} - {capped_words}, sum(weight) OVER () - {capped_weight}) AS level",
        )
        .selectExpr(
            *sources.columns, "least(cap, weight * max(level) OVER ()) AS target"
        )
    )


def count_shard_slots(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Compute `n_slots` per `shard` and `source` from each source's `n_draws` and `first_ticket`.

    Every draw gets a global index, and the indices are permuted and split into shards. This is
    equivalent to independent multinomial draws conditioned on their totals.
    """
    total_draws = _total_draws(quotas)
    last_draw = f"least(start + {_DRAWS_PER_ROW}, n_draws) - 1"
    position = permute_index(expr("first_ticket + draw"), lit(total_draws), lit(seed))
    return save(
        quotas.filter("n_draws > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, n_draws - 1, {_DRAWS_PER_ROW})) AS start"
        )
        .repartition(_n_tasks(quotas, total_draws), "source", "start")
        .selectExpr(
            "source", "first_ticket", f"explode(sequence(start, {last_draw})) AS draw"
        )
        .groupBy(floor(position / shard_blocks).alias("shard"), "source")
        .agg(count("*").alias("n_slots"))
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `size` - 1, without a lookup table.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the
    indices and swaps each pair based on a hash bit, so it is a bijection for any size.
    """

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - value, size)
        pair_hash = xxhash64(key, round_number, greatest(value, partner))
        return when(pair_hash < 0, partner).otherwise(value)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _select_with_document_key(docs: DataFrame, value: Column) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("source").cast("string"), value)


def _total_draws(quotas: DataFrame) -> int:
    return quotas.agg(F.sum("n_draws")).first()[0] or 1


def _n_tasks(quotas: DataFrame, n_draws: int) -> int:
    """Derive the task count from `n_draws`, as Spark would pick too few from the pre-explode size."""
    return max(
        quotas.sparkSession.sparkContext.defaultParallelism, n_draws // _DRAWS_PER_TASK
    )


def _hash_section(hash_col: str) -> Column:
    return shiftright(hash_col, 64 - _SECTION_BITS)


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota, block and draw counts, and first global draw index."""
    n_draws_sql = (
        f"quota DIV source_size * n_blocks + ceil(quota % source_size / {block_words})"
    )
    return (
        sources.selectExpr("*", "CAST(round(target) AS BIGINT) AS quota")
        .selectExpr("*", f"ceil(source_size / {block_words}) AS n_blocks")
        .selectExpr("*", f"IF(source_size = 0, 0, {n_draws_sql}) AS n_draws")
        .selectExpr(
            "*", "sum(n_draws) OVER (ORDER BY source) - n_draws AS first_ticket"
        )
    )


def _pack_documents(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per document and `block` it overlaps, with `held` words at offset `place`."""
    hashed = doc_sizes.filter("size > 0").withColumn(
        "lot", xxhash64(lit(seed), "doc_id")
    )
    block_range = (
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    return (
        with_offsets(
            hashed, "size", ["lot", "doc_id"], _hash_section("lot"), ["source"]
        )
        .selectExpr("*", f"explode({block_range}) AS block")
        .selectExpr(
            *DOCUMENT_KEY,
            "size",
            "block",
            f"greatest(offset - block * {block_words}, 0) AS place",
            f"greatest(block * {block_words} - offset, 0) AS first_word",
        )
        .selectExpr("*", f"least(size - first_word, {block_words} - place) AS held")
    )


def _sample_blocks(
    slot_counts: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each slot a `source` and a `block`, from which at most `wanted` words are used.

    Only full blocks are permuted. A source's partial block ends each pass, which keeps totals exact.
    """
    slot_offsets = with_offsets(
        slot_counts, "n_slots", ["shard"], shiftright("shard", 12), ["source"]
    )
    n_full_blocks = expr(f"source_size DIV {block_words}")
    permuted = permute_index(col("turn"), n_full_blocks, col("key"))
    return (
        null_safe_join(slot_offsets, quotas, ["source"])
        .repartition(_n_tasks(quotas, _total_draws(quotas)), "shard")
        .selectExpr("*", "explode(sequence(offset, offset + n_slots - 1)) AS draw")
        .selectExpr("*", "draw DIV n_blocks AS pass", "draw % n_blocks AS turn")
        .selectExpr(
            "*",
            f"xxhash64({seed}, source, pass) AS key",
            f"quota - pass * source_size - turn * {block_words} AS wanted",
            f"""row_number() OVER (
                PARTITION BY shard ORDER BY xxhash64({seed}, first_ticket + draw)) - 1 AS slot""",
        )
        .withColumn(
            "block", when(col("turn") < n_full_blocks, permuted).otherwise(col("turn"))
        )
        .select("shard", "slot", "source", "block", "wanted")
    )
