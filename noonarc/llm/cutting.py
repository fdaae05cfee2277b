"""Removing stretches from texts, in built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noonarc.llm.documents import MAX_BROADCAST_IDS, with_join_hint
from noonarc.workspace import new_folder_path

RANGES_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT>>"


def remove_ranges(
    texts: DataFrame, ranges: DataFrame, max_broadcast_ranges: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Remove the ``ranges`` (``doc_id, start, end``, in code points) from ``texts``.

    Ranges that touch are merged first. A text without any is passed on as it is.

    Returns:
        For every row, ``doc_id``, the remaining ``text``, ``removed_chars`` and the ``removed`` ranges.
    """
    by_document = new_folder_path(_merge_ranges(ranges))
    n_ranges = by_document.agg(F.sum(F.size("removed"))).first()[0] or 0
    removed = F.coalesce("removed", F.array().cast(RANGES_SCHEMA))
    kept = F.arrays_zip(
        F.array_prepend("removed.end", 0),
        F.array_append("removed.start", F.length("text")),
    )
    return (
        texts.join(
            with_join_hint(by_document, n_ranges, max_broadcast_ranges),
            "doc_id",
            "left",
        )
        .withColumn("kept", F.when(F.isnotnull("removed"), kept.cast(RANGES_SCHEMA)))
        .select(
            "doc_id",
            F.when(F.isnull("kept"), F.col("text"))
            .otherwise(_concat_kept_segments())
            .alias("text"),
            F.aggregate(
                removed, F.expr("0L"), lambda so_far, cut: so_far + cut.end - cut.start
            ).alias("removed_chars"),
            removed.alias("removed"),
        )
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Each document's union of ranges as ``removed``, as few and in order."""
    earlier = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens = F.isnull("reached") | (F.col("start") > F.col("reached"))
    starts, ends = (
        F.sort_array(F.collect_list(F.when(opens, F.col(name))))
        for name in ("start", "reached")
    )
    removed = F.arrays_zip(starts, F.array_append(ends, F.max("end"))).cast(
        RANGES_SCHEMA
    )
    return (
        ranges.withColumn("reached", F.max("end").over(earlier))
        .groupBy("doc_id")
        .agg(removed.alias("removed"))
    )


def _concat_kept_segments() -> Column:
    """The stretches ``kept`` of ``text``, joined.

    Finding a code point means counting from the start of a string. So the text is first cut into bundles of stretches,
    and a long text is counted through once per bundle and not once per stretch.
    """
    per_bundle = F.ceil(F.sqrt(F.size("kept"))).cast("int")

    def of_bundle(first: Column) -> Column:
        bundle = F.slice("kept", first, per_bundle)
        origin = F.element_at("kept", first).start

        def joined(part: Column) -> Column:
            stretches = F.transform(
                bundle,
                lambda own: F.substring(
                    part, own.start - origin + 1, own.end - own.start
                ),
            )
            return F.array_join(stretches, "")

        return F.transform(
            F.array(
                F.substring("text", origin + 1, F.element_at(bundle, -1).end - origin)
            ),
            joined,
        )[0]

    return F.array_join(
        F.transform(F.sequence(F.lit(1), F.size("kept"), per_bundle), of_bundle), ""
    )
