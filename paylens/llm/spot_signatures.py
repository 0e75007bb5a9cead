"""Document fingerprints from the words that follow very common words.

Running text is full of common words, while menus, notices and lists have few,
so chains of content words behind common ones describe what an article says. A
document's fingerprint is the set of its chains. Sets are compared by Jaccard
similarity, which cannot exceed the ratio of their sizes: documents only meet
others of about the same set size that share one of their rarest signatures.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.components import smallest_reachable
from paylens.llm.storage import pinned

# The commonest function words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au avec ce dans de des du en est et la le les par pour que qui sur un une "
    "auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "con del el es las lo los no para por se su una y").split()


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def any_of(words: list[str]) -> str:
    """A pattern for any of the words that looks at each first letter once."""
    by_letter = groupby(sorted(words), key=lambda w: w[0])
    return "|".join(f"{letter}(?:{'|'.join(re.escape(w[1:]) for w in group)})" for letter, group in by_letter)


def signatures(text: Column, chain: int = 2, common: list[str] = COMMON_WORDS, reach: int = 8) -> Column:
    """The distinct signatures of a text as sorted hashes.

    A signature is ``chain`` content words in a row, leaving out common words
    between them. It starts at each content word that follows a common word or
    has none among the ``reach`` words before it, so that lists and other
    stretches without common words count too. In a text of common words only,
    every word starts one. Null and empty texts, and texts without words, have
    none. Case and ASCII punctuation don't matter.
    """
    def chains(parts: Column) -> Column:
        # Every part has a word, so the next parts hold the rest of a chain.
        def hashed(part: Column, i: Column) -> Column:
            following = (F.coalesce(F.get(parts, i + n), F.lit("")) for n in range(1, chain))
            return F.xxhash64(F.substring_index(F.concat(part, *following), " ", chain + 1))

        return F.sort_array(F.array_distinct(F.transform(parts, hashed)))

    def starts(plain: Column) -> Column:
        # Each part but the first begins right after a common word. Words out of its reach begin parts of their own.
        far = f"^((?: [^ ]+){{{reach}}})(?= [^ ])"

        def cut(part: Column, i: Column) -> Column:
            near = F.when(i == 0, "").otherwise(F.regexp_extract(part, far, 1))
            return once(near, lambda n: F.when((i > 0) & (n == ""), F.array(part)).otherwise(
                F.filter(F.concat(F.array(n), F.split(F.substring(part, F.length(n) + 1, F.length(part)), "(?= )")),
                         lambda p: p != "")))

        return F.flatten(F.transform(F.split(plain, f" (?:{any_of(common)})(?= |$)"), cut))

    def worded(parts: Column) -> Column:
        return F.filter(parts, lambda part: F.trim(part) != "")

    def all_parts(plain: Column) -> Column:
        return once(worded(starts(plain)), lambda p: F.when(F.size(p) > 0, p).otherwise(worded(F.split(plain, "(?= )"))))

    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[\x00-/:-@\[-`{-\x7f]+", " "))
    return F.coalesce(once(once(plain, all_parts), chains), F.array().cast("array<long>"))


def fingerprint(signature_set: Column) -> Column:
    """A short name of a signature set: 32 hex digits, equal for equal sets."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(signature_set, F.lit(seed))), 16, "0") for seed in (0, 1))))


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """The Jaccard similarity of two signature sets, or 0 if it is below ``least``.

    Sets whose sizes alone rule ``least`` out are not intersected. Two empty
    sets are equal.
    """
    sizes = F.greatest(F.size(left), F.size(right))
    shared = F.size(F.array_intersect(left, right))
    similarity = shared / (F.size(left) + F.size(right) - shared)
    return (F.when(sizes == 0, 1.0)
            .when(F.least(F.size(left), F.size(right)) < least * sizes, 0.0)
            .otherwise(F.when(similarity >= least, similarity).otherwise(0.0)))


def similar_documents(docs: DataFrame, least: float = 0.8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (id, fingerprint, class_id) per document.

    Documents of at least ``least`` likeness are linked, and ``class_id`` is
    the smallest id that links lead to. Equal sets are compared once. Sizes are
    cut into partitions so wide that similar sets lie in the same or the next
    one; in these, two similar sets share one of their rarest signatures, which
    unlike texts with a common footer don't.
    """
    sets = docs.select(F.col(id), signatures(F.col(text)).alias("set")).withColumn("fingerprint", fingerprint(F.col("set")))
    names = pinned(sets.select(id, "fingerprint"))
    different = pinned(sets.groupBy("fingerprint").agg(F.min(id).alias("id"), F.first("set").alias("set"))
                       .where("id IS NOT NULL"))
    size = F.size("set")
    level = F.floor(F.log(size.cast("double")) / -math.log(least))
    each = different.select("id", size.alias("size"), level.alias("level"), F.explode("set").alias("signature"))
    common = each.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Signatures of one document only come first, but can't be shared.
    rarest = each.join(common, "signature", "left").groupBy("id", "size", "level").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "signature"))).alias("rarest"))
    first = F.slice("rarest", 1, F.col("size") - F.ceil(F.col("size") * least - 1e-9).cast("int") + 1)
    keyed = pinned(rarest.select("id", "size", "level", F.explode(first).alias("s")).where("s.n > 1")
                   .select("id", "size", "level", "s.signature"))
    upper = keyed.select("id", "size", "signature", F.explode(F.array("level", F.col("level") - 1)).alias("level"))
    left, right = keyed.alias("l"), upper.alias("r")
    # Candidates are ids only; each pair fetches its sets once.
    candidates = (left.join(right, [F.col("l.level") == F.col("r.level"), F.col("l.signature") == F.col("r.signature"),
                                    F.col("l.id") != F.col("r.id"),
                                    F.least("l.size", "r.size") >= least * F.greatest("l.size", "r.size")])
                  .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct())
    pairs = (candidates.join(different.select(F.col("id").alias("a"), F.col("set").alias("a_set")), "a")
             .join(different.select(F.col("id").alias("b"), F.col("set").alias("b_set")), "b")
             .where(likeness(F.col("a_set"), F.col("b_set"), least) > 0).select("a", "b"))
    groups = smallest_reachable(pairs)
    classes = (different.join(groups, different["id"] == groups["node"], "left")
               .select("fingerprint", F.coalesce("smallest", "id").alias("class_id")))
    return names.join(classes, "fingerprint", "left").select(id, "fingerprint", "class_id")
