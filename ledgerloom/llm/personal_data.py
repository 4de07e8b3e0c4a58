"""Personal data (PII) detection and redaction by bootstrapped contextual extraction (Agichtein and Gravano, 2000).

Emails, addresses, card numbers and phone numbers that pass validation are the seeds. Their surrounding words form
context patterns, and the patterns and the identifier-like tokens they match (instances) form a bipartite graph. A
pattern's confidence is the fraction of its distinct instances that are personal data. High-confidence patterns label
their other instances, which in turn support more patterns. A token detected in one context is flagged everywhere.

When most identifier-like tokens are seeds, even "the _" would get high confidence. A pattern must therefore also be
specific: much more frequent around identifiers than around their neighbouring words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import (
    PASSTHROUGH_PREFIX,
    document_key,
    skew_aware_join,
    pack_columns,
    unpack_columns,
    document_text,
    join_document_decisions,
)
from ledgerloom.llm.identifiers import LEARNED_KIND, may_have_mentions, find_mentions
from ledgerloom.llm.spans import replace_spans
from ledgerloom.sources.scratch import materialize, release, supersede

_TOKEN_PATTERN = r"\p{L}+|\p{N}+|\S"
_NEARBY_PER_FILLER = 2


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Add `spans`, a sorted array of the `start`, `end` and `kind` of all personal data in the full text.

    Spans of different seed kinds may overlap. Null and empty texts have no spans, and duplicate rows get identical
    spans. Duplicate texts do not increase a pattern's support. `options` are passed to `bootstrap`.
    """
    return unpack_columns(_with_spans(docs, options), "spans")


def redact(docs: DataFrame, **options) -> DataFrame:
    """Replace each personal data span with a tag such as <EMAIL>, and update `n_chars` if the column exists.

    Rows without personal data, including those with null text, are unchanged.
    """

    def format_tag(span: Column, _: Column) -> Column:
        return F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))

    text_col = PASSTHROUGH_PREFIX + "text"
    n_chars_col = PASSTHROUGH_PREFIX + "n_chars"
    has_spans = F.size("spans") > 0
    redacted = replace_spans(F.make_valid_utf8(text_col), F.col("spans"), format_tag)
    packed_docs = _with_spans(docs, options).withColumn(
        text_col, F.when(has_spans, redacted).otherwise(F.col(text_col))
    )
    if n_chars_col in packed_docs.columns:
        length = F.length(text_col).cast(packed_docs.schema[n_chars_col].dataType)
        packed_docs = packed_docs.withColumn(
            n_chars_col, F.when(has_spans, length).otherwise(F.col(n_chars_col))
        )
    return unpack_columns(packed_docs)


def bootstrap(
    edges: DataFrame,
    nearby_patterns: DataFrame,
    min_confidence: float = 0.75,
    min_support: int = 3,
    generations: int = 3,
) -> DataFrame:
    """Return the non-seed instances matched by high-confidence patterns, with their `confidence` and `uses` count.

    `edges` must be materialized and have one row per `pattern` and `instance`, with `uses` and `is_seed` columns.
    `nearby_patterns` holds the patterns of roughly a dozen tokens around each instance. A pattern must match at least
    `min_support` known instances. Errors compound with each iteration, so `generations` caps the iteration count.
    """
    patterns = materialize(
        edges.groupBy("pattern")
        .agg(F.count_if("is_seed").alias("seeds"), F.count("*").alias("fillers"))
        .filter((F.col("fillers") >= min_support) & (F.col("seeds") < F.col("fillers")))
    )
    generic_patterns = (
        skew_aware_join(nearby_patterns, patterns, "pattern", "fillers")
        .groupBy("pattern", "fillers")
        .agg(F.count_distinct("instance").alias("elsewhere"))
        .filter(F.col("elsewhere") > _NEARBY_PER_FILLER * F.col("fillers"))
    )
    patterns = supersede(
        patterns, patterns.join(generic_patterns, "pattern", "left_anti")
    )
    candidates = materialize(
        skew_aware_join(edges.filter(~F.col("is_seed")), patterns, "pattern", "fillers")
    )
    # Decimal sums are order-independent, so the result is deterministic for patterns right at the threshold.
    learned = materialize(
        candidates.select(
            "instance", F.lit(0).cast("decimal(9,8)").alias("confidence"), "uses"
        ).limit(0)
    )
    learned_count = 0
    for _ in range(generations):
        confidence = (F.col("seeds") + F.zeroifnull(F.sum("confidence"))) / (
            F.col("fillers") + 1
        )
        confident_patterns = materialize(
            skew_aware_join(
                candidates.drop("uses"), learned, "instance", "uses", "left"
            )
            .groupBy("pattern", "seeds", "fillers")
            .agg(
                confidence.cast("decimal(9,8)").alias("confidence"),
                F.count("confidence").alias("found"),
            )
            .filter(
                (F.col("confidence") >= min_confidence)
                & (F.col("seeds") + F.col("found") >= min_support)
            )
        )
        scored_edges = skew_aware_join(
            candidates.drop("seeds", "fillers"),
            confident_patterns,
            "pattern",
            "fillers",
            "left",
        )
        scored_instances = scored_edges.groupBy("instance").agg(
            F.max("confidence").alias("confidence"), F.sum("uses").alias("uses")
        )
        learned = supersede(learned, scored_instances.filter("confidence IS NOT NULL"))
        release(confident_patterns)
        if learned_count == (learned_count := learned.count()):
            break
    release(patterns, candidates)
    return learned


def _with_spans(docs: DataFrame, options: dict) -> DataFrame:
    """Return documents in `pack_columns` form with `spans`. Texts are scanned once; matches are stored only as hashes."""
    candidate_docs, skipped_docs = (
        docs.filter(may_have_mentions(document_text()) == flag)
        for flag in (True, False)
    )
    mentions = materialize(
        candidate_docs.select(
            document_key().alias("key"), document_text().alias("text")
        )
        .select("key", F.inline(find_mentions(F.col("text"))))
        .withColumns(
            {
                side: F.regexp_extract_all(F.lower(side), F.lit(_TOKEN_PATTERN), 0)
                for side in ("before", "after")
            }
        )
        .select(
            "key",
            "start",
            "end",
            "kind",
            F.xxhash64("value").alias("instance"),
            *_mention_contexts(),
        )
    )
    is_seed = F.col("kind") != LEARNED_KIND
    edges = materialize(
        mentions.withColumn("pattern", F.explode("patterns"))
        .groupBy("pattern", "instance")
        .agg(F.max(is_seed).alias("is_seed"), F.count("*").alias("uses"))
    )
    learned_instances = bootstrap(
        edges,
        mentions.select(F.explode("nearby").alias("pattern"), "instance"),
        **options,
    )
    learned_mentions = skew_aware_join(
        mentions.filter(~is_seed), learned_instances, "instance", "uses"
    ).select(mentions.columns)
    spans = materialize(
        mentions.filter(is_seed)
        .union(learned_mentions)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "kind"))).alias(
                "spans"
            ),
            F.count("*").alias("count"),
        )
    )
    release(mentions, edges, learned_instances)
    annotated_docs = join_document_decisions(candidate_docs, spans).unionByName(
        pack_columns(skipped_docs), allowMissingColumns=True
    )
    return annotated_docs.withColumn("spans", F.coalesce("spans", F.array()))


def _mention_contexts() -> tuple[Column, Column]:
    """Build a mention's own `patterns` and those of its `nearby` tokens from the tokens `before` and `after` it."""

    def hash_token_contexts(side: str) -> Column:
        return F.flatten(
            F.transform(
                side,
                lambda _, i: _hash_context_patterns(
                    *(F.get(side, i + offset) for offset in (-2, -1, 1, 2))
                ),
            )
        )

    context_positions = (("before", -2), ("before", -1), ("after", 1), ("after", 2))
    mention_patterns = _hash_context_patterns(
        *(
            F.try_element_at(side, F.lit(position))
            for side, position in context_positions
        )
    )
    nearby_patterns = F.array_union(
        hash_token_contexts("before"), hash_token_contexts("after")
    )
    return mention_patterns.alias("patterns"), nearby_patterns.alias("nearby")


def _hash_context_patterns(
    second_prev_token: Column,
    prev_token: Column,
    next_token: Column,
    second_next_token: Column,
) -> Column:
    """Hash the contexts of a token slot: the previous token, the previous two, the next two, and one on each side."""
    slot, space = F.lit(" _ "), F.lit(" ")
    contexts = F.array(
        F.concat(prev_token, slot),
        F.concat(second_prev_token, space, prev_token, slot),
        F.concat(slot, next_token, space, second_next_token),
        F.concat(prev_token, slot, next_token),
    )
    return F.transform(
        F.filter(contexts, F.isnotnull), lambda context: F.xxhash64(context)
    )
