"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a stopword (the anchor) followed by a chain of content words. Stopwords indicate natural-language prose,
so menus, tables and other boilerplate produce few signatures. Texts are compared by the Jaccard similarity of their
signature sets. Sets of very different lengths cannot be similar, so they are partitioned by length and only compared
within one partition or across two adjacent ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import let, document_text

# Articles, auxiliaries, pronouns, conjunctions and prepositions of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    the a an is are was were be been has have had do does can will it this that and or not
    of to in on at by for from with as
    der die das den dem des ein eine einen ist sind war hat wird sich und oder nicht zu von mit auf für im als
    le la les un une du est sont il elle qui que et ou pas de à au en dans par pour sur avec
    el los las una es son se lo y o no del al con por para
    """.split())


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain_length: int = 2,
    spot_distance: int = 1,
) -> Column:
    """Return a text's sorted, distinct signature hashes. Each chain takes every `spot_distance`-th content word.

    Case and punctuation are ignored, and chains are truncated at the end of the text. If a text has no anchors, every
    word is used as one, so only texts without words have no signatures.
    """

    def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
        chain = (
            F.get(content_words, start + (step * spot_distance - 1))
            for step in range(1, chain_length + 1)
        )
        return F.xxhash64(anchor, *chain)

    def hash_signatures(words: Column, anchor_positions: Column) -> Column:
        # An anchor's position minus the number of preceding anchors is the index of the next content word.
        anchored = let(
            F.filter(words, lambda word: ~word.isin(*anchors)),
            lambda content_words: F.transform(
                anchor_positions,
                lambda pos, i: hash_chain(words[pos], content_words, pos - i),
            ),
        )
        unanchored = F.transform(
            words, lambda word, pos: hash_chain(word, words, pos + 1)
        )
        return F.when(F.size(anchor_positions) > 0, anchored).otherwise(unanchored)

    def extract_signatures(words: Column) -> Column:
        anchor_positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(word.isin(*anchors), pos))
        )
        return let(
            anchor_positions, lambda positions: hash_signatures(words, positions)
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(let(words, extract_signatures)))


def fingerprint(signatures: Column) -> Column:
    """Encode the bytes of a signature set as a single Base64 string."""
    hex_digits = F.array_join(
        F.transform(signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")), ""
    )
    return F.replace(F.base64(F.unhex(hex_digits)), F.lit("\r\n"))


def with_signatures(docs: DataFrame, **options) -> DataFrame:
    """Add the `signatures` of the full text. Null and empty texts have none; identical texts have identical sets."""
    return docs.withColumn("signatures", spot_signatures(document_text(), **options))


def length_partition(size: Column, threshold: float) -> Column:
    """Return the partition for a set of `size`. Sets with similarity >= `threshold` are at most one partition apart."""
    if not 0 <= threshold <= 1:
        raise ValueError("a similarity lies between 0 and 1")
    width = 1e-6 - math.log(threshold) if threshold else math.inf
    return F.floor(F.log(F.greatest(size, F.lit(1))) / width)


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or null if below `threshold`. Two empty sets score 1.

    The intersection is only computed if the partitions and set sizes allow the threshold to be met.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    within_one_partition = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        <= 1
    )
    similarity = let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return F.when(max_size == 0, 1.0).when(
        within_one_partition & (min_size / max_size >= threshold),
        let(similarity, lambda score: F.when(score >= threshold, score)),
    )
