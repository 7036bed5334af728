"""Find training documents that hold benchmark passages.

Spaced-seed hashing: a fixed mask picks five words out of a stretch of seven
and ignores the other two, so a substituted word hides a passage only from
the masks and places that look at it.  Benchmark and training hashes are
joined, and the words around each hit are compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word positions that each mask looks at; both span seven words.
MASKS = ((0, 1, 3, 5, 6), (0, 1, 2, 4, 6))
SPAN = 7
#: Benchmark seeds broadcast at once, about 450 bytes each.
SEEDS_AT_ONCE = 200_000


def words(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits."""
    found = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(found, lambda w: F.xxhash64(w))


def seeds(tokens: str) -> Column:
    """Spaced hashes of a token array: all places of the first mask, then all
    of the second."""
    each = ", ".join(
        f"transform(places, i -> xxhash64({', '.join(f'get({tokens}, i + {k})' for k in mask)}))" for mask in MASKS)
    return F.expr(f"concat({each})")


def _seeded(rows: DataFrame, name: str) -> DataFrame:
    """(name, tokens, n, seeds) with the n places of each mask.

    No filter stands on these columns and the seeds are exploded with an outer
    generator; otherwise the optimizer would compute all of them twice.
    """
    tokens = rows.select(name, words(F.col("text")).alias("tokens"))
    places = F.expr(f"if(size(tokens) >= {SPAN}, sequence(0, size(tokens) - {SPAN}), cast(array() AS array<int>))")
    return (tokens.withColumn("places", places)
            .select(name, "tokens", F.greatest(F.size("places"), F.lit(1)).alias("n"), seeds("tokens").alias("seeds")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 25, similarity: float = 0.8,
               verbatim: int = SPAN) -> DataFrame:
    """(doc_id, item_id, similarity) for each document that holds a passage of
    a benchmark item.

    A passage counts if, of ``window`` consecutive words of the item (all, if
    it has fewer), a share of at least ``similarity`` stands in the document
    at the same distances, or if ``verbatim`` words or more (seven to
    ``window``) stand there one after another.  Every window around a hit is
    tried; similarity is the largest share found.  Case,
    punctuation and white space are ignored.  Null texts and items of fewer
    than seven words match nothing; repeated rows give one result; other
    columns are ignored.  The corpus is never shuffled for the search: the
    benchmark's seeds are broadcast in blocks of bounded size.
    """
    items = _seeded(benchmark.select(F.col("item_id"), "text"), "item_id")
    at = F.expr("pmod(pos, n)")
    begin = F.greatest(F.lit(0), at + SPAN - window)  # of the first window that holds the seed
    known = (items.select("item_id", "tokens", "n", F.posexplode_outer("seeds").alias("pos", "seed"))
             .select("item_id", F.col("seed").alias("item_seed"), (at - begin).alias("ahead"),
                     F.least(F.lit(window), F.size("tokens")).alias("width"),
                     F.slice("tokens", begin + 1, at + window - begin).alias("expected")).distinct())
    blocks = max(1, -(-known.count() // SEEDS_AT_ONCE))
    texts = _seeded(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id")
    placed = texts.select("doc_id", "tokens", "n", F.posexplode_outer("seeds").alias("pos", "seed"))

    def leaks(block: int) -> DataFrame:
        part = known.filter(F.pmod(F.xxhash64("item_seed"), F.lit(blocks)) == block) if blocks > 1 else known
        hits = placed.join(F.broadcast(part), F.col("seed") == F.col("item_seed"))
        # Word by word, not with a higher-order function: so explode, join and comparison compile into
        # one loop, which never copies a document's tokens for each of its seeds.
        first = "pmod(pos, n) - ahead"
        same = ", ".join(f"if(coalesce(get(tokens, {first} + {k}) = get(expected, {k}), false), '1', '0')"
                         for k in range(2 * window - SPAN))
        windows = "sequence(0, greatest(size(expected) - width, 0))"
        equal = f"array_max(transform({windows}, k -> length(replace(substring(same, k + 1, width), '0', ''))))"
        return (hits.select("doc_id", "item_id", "expected", "width", F.expr(f"concat({same})").alias("same"))
                .select("doc_id", "item_id", F.expr(f"{equal} / width").alias("similarity"),
                        F.contains("same", F.lit("1" * verbatim)).alias("in_a_row")))

    # Filtered only here: a filter on the single hits would compare their words a second time.
    return (reduce(DataFrame.unionByName, map(leaks, range(blocks)))
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.max("in_a_row").alias("in_a_row"))
            .filter((F.col("similarity") >= similarity) | F.col("in_a_row")).drop("in_a_row"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark passage is found."""
    leaks = find_leaks(docs, benchmark, **options).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leak_id"], "left_anti")
