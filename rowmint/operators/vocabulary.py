"""Weighted sampling from vocabulary tables of any size, for vocabularies too large for a pack."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.errors import PackError, TooFewValuesError
from rowmint.functions.draws import DEFAULT_SEED, cell_seed, draw
from rowmint.functions.sql import identifier, map_lookup
from rowmint.operators.columns import build_key_exprs
from rowmint.sinks.stores import store
from rowmint.storage import new_scratch_dir

WORDS_PER_BUCKET = 50_000
MAX_VOCABULARIES = 10_000
MAX_BROADCAST_BUCKETS = 500_000

# Range buckets (slots) added to a vocabulary's word count, so even a single word's samples span many join keys.
_EXTRA_BUCKETS = 256
_WIDE_DECIMAL_TYPE = "DECIMAL(38, 0)"


class Vocabularies:
    """Weighted vocabularies, one per locale and kind, built from a table of `locale`, `kind`, `word` and `weight`.

    Rows without a positive weight are ignored, and the weights of duplicate words are summed. Each word covers an
    interval of its vocabulary's cumulative weight range, in integers of up to 38 digits, and a sample is a random
    point in that range. Probabilities are therefore exact even for the rarest word, and independent of other
    vocabularies.

    Two equi-joins map a point to its word. Words are hashed into buckets of bounded size. The full range is split
    into equal-width range buckets (slots) to find the hash bucket, and each hash bucket's range is split again to
    find the word. A very frequent word spans many slots, which avoids a hot key. Only vocabulary names and totals
    are collected to the driver.
    """

    def __init__(self, entries: DataFrame) -> None:
        scratch_dir = new_scratch_dir(entries.sparkSession, "vocabularies")
        scaled_weight = F.expr(
            f"sum(CAST(weight AS {_WIDE_DECIMAL_TYPE})) * {_EXTRA_BUCKETS} AS length"
        )
        words_df = store(
            entries.filter("weight > 0")
            .groupBy("locale", "kind", "word")
            .agg(scaled_weight),
            f"{scratch_dir}/words",
        )
        stats = (
            words_df.groupBy("locale", "kind")
            .agg(F.count("*"), F.sum("length"))
            .take(MAX_VOCABULARIES + 1)
        )
        if len(stats) > MAX_VOCABULARIES:
            raise PackError(f"the table has more than {MAX_VOCABULARIES} vocabularies")
        self.names: list[tuple[str, str]] = sorted(
            (locale, kind) for locale, kind, _, _ in stats
        )

        def lookup_expr(values: list[str] | list[int]) -> str:
            by_name = {
                f"{len(locale)} {locale}{kind}": value
                for (locale, kind, _, _), value in zip(stats, values)
            }
            return map_lookup("concat(length(locale), ' ', locale, kind)", by_name)

        self._total = f"CAST({lookup_expr([str(total) for *_, total in stats])} AS {_WIDE_DECIMAL_TYPE})"
        bucket_count = f"bigint({lookup_expr([count // WORDS_PER_BUCKET + 1 for _, _, count, _ in stats])})"
        self._coarse_width = _bucket_width_expr(self._total, bucket_count)

        words_df = words_df.selectExpr(
            "*", f"pmod(xxhash64(word), {bucket_count}) AS bucket"
        )
        slot_count = f"count(*) + bigint({_EXTRA_BUCKETS} * double(sum(length)) / double({self._total}))"
        agg_exprs = (F.sum("length").alias("length"), F.expr(f"{slot_count} AS slots"))
        buckets_df = words_df.groupBy("locale", "kind", "bucket").agg(*agg_exprs)
        buckets_df = store(
            buckets_df.withColumn(
                "width", F.expr(_bucket_width_expr("length", "slots"))
            ),
            f"{scratch_dir}/buckets",
        )
        can_broadcast = 2 * buckets_df.count() <= MAX_BROADCAST_BUCKETS

        self._buckets = _explode_range_buckets(
            buckets_df, "locale, kind", "bucket", self._coarse_width
        ).drop("slots")
        self._buckets = F.broadcast(self._buckets) if can_broadcast else self._buckets
        widths_df = buckets_df.select("locale", "kind", "bucket", "width")
        words_df = words_df.join(
            F.broadcast(widths_df) if can_broadcast else widths_df,
            ["locale", "kind", "bucket"],
        )
        self._words = store(
            _explode_range_buckets(
                words_df, "locale, kind, bucket", "word", "width"
            ).drop("width"),
            f"{scratch_dir}/slots",
        )

    def draw(self, requests_df: DataFrame) -> DataFrame:
        """Sample a `word` and its `share` of the total weight for each row of `locale`, `kind`, `seed` and `wish`.

        `wish` is an arbitrary passthrough column. The word depends only on the seed and the row's vocabulary.
        Rows with no matching vocabulary are dropped.
        """
        high, low = (
            f"CAST(shiftrightunsigned({draw('seed', part)}, 2) AS {_WIDE_DECIMAL_TYPE})"
            for part in range(2)
        )
        in_range = "start <= point AND point < start + length"
        return (
            requests_df.selectExpr(
                "wish",
                "locale",
                "kind",
                f"({high} * {2**62} + {low}) % {self._total} AS point",
            )
            .selectExpr("*", f"point DIV {self._coarse_width} AS slot")
            .join(self._buckets, ["locale", "kind", "slot"])
            .filter(in_range)
            .withColumn("point", F.expr("point - start"))
            .selectExpr(
                "wish", "locale", "kind", "bucket", "point", "point DIV width AS slot"
            )
            .join(self._words, ["locale", "kind", "bucket", "slot"])
            .filter(in_range)
            .selectExpr(
                "wish",
                "locale",
                "kind",
                "word",
                f"double(length) / double({self._total}) AS share",
            )
        )


def with_drawn(
    table: DataFrame,
    name: str,
    vocabulary: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add column `name` with a `word` sampled from `vocabulary` in proportion to its integer `weight`."""
    constant_keys = ("'' AS locale", "'' AS kind")
    vocabularies = Vocabularies(vocabulary.selectExpr(*constant_keys, "word", "weight"))
    if not vocabularies.names:
        raise TooFewValuesError(
            f"the vocabulary for {name} has no word with a weight above 0"
        )
    seed_expr = cell_seed(seed, name, *build_key_exprs(table, key))
    sampled_df = vocabularies.draw(
        table.selectExpr("struct(*) AS wish", *constant_keys, f"{seed_expr} AS seed")
    )
    return sampled_df.selectExpr("wish.*", f"word AS {identifier(name)}")


def _bucket_width_expr(length: str, bucket_count: str) -> str:
    """Return a width expression that splits `length` into roughly `bucket_count` range buckets.

    The width affects only the number of buckets, not correctness.
    """
    return (
        f"CAST(greatest(double({length}) / {bucket_count}, 1) AS {_WIDE_DECIMAL_TYPE})"
    )


def _explode_range_buckets(
    ranges_df: DataFrame, partition_by: str, order_by: str, width: str
) -> DataFrame:
    """Add `start` as the exclusive prefix sum of `length` per partition, and emit one row per overlapping `slot`."""
    offsets_df = ranges_df.selectExpr(
        "*",
        f"sum(length) OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - length AS start",
    )
    return offsets_df.selectExpr(
        "*",
        f"explode(sequence(start DIV {width}, (start + length - 1) DIV {width})) AS slot",
    )
