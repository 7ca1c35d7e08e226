"""Fingerprints of documents by spot signatures: the words that follow common words.

A text's common words are anchors.  After each one, the next CHAIN words that
aren't common make a signature, and the set of all signatures is the
fingerprint.  Running text is full of anchors while menus, tables and other
boilerplate have few, so the fingerprint follows the prose.  An edit changes only the
signatures around it, and the Jaccard likeness of two sets tells how much text two
documents share.

Texts without common words, such as other languages, code and tables, need anchors
too: the first word is one, and so is one word in SPARE_ANCHORS by its hash.

Everything here is built from column functions, so no text leaves the JVM.

Defined results: null texts are empty; a text without words has an empty
fingerprint, and two of them are alike; rows that repeat a doc_id are documents of
their own, in the order of a hash of their texts; exact repeats share one
result; rows without doc_id come last; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.operators.ranking import totals_before

#: The commonest function words of English, French, German and Spanish.
COMMON_WORDS = (
    "a and are as at be been but by for from had has have he her his i in is it not of on or she that the their they "
    "this to was we were which will with you "
    "au aux avec ce dans de des du elle en est et il la le les leur ne nous on ou par pas plus pour que qui se son sur "
    "un une "
    "als auch auf aus das dem den der die ein eine er es für im ist mit nicht sich sie sind und von war werden wie zu "
    "al como con del el la las lo los más no o para pero por se su sus una y").split()
CHAIN = 2
SPARE_ANCHORS = 16
#: Sets whose lengths differ by more than this factor are never compared: their likeness is below 1/64 and counts as 0.
MOST_TIMES_LONGER = 64
SPOT = "\x01"
BETWEEN_WORDS = r"[\x01\x20\x09-\x0D.,;:!?]+"


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted set of a text's signatures, as 32-bit numbers."""
    words = F.split(F.lower(text), BETWEEN_WORDS)
    # One string in which a mark stands for every anchor, as in "^quick brown ^fox ": chains start at the marks.
    marked = F.concat(F.lit(SPOT), F.array_join(F.transform(words, lambda w: (
        F.when(w.isin("", *COMMON_WORDS), F.when(w == "", w).otherwise(F.lit(SPOT)))
         .when(F.pmod(F.hash(w), F.lit(SPARE_ANCHORS)) == 0, F.concat(F.lit(SPOT), w, F.lit(" ")))
         .otherwise(F.concat(w, F.lit(" "))))), ""))
    word = f"[^{SPOT} ]+ "
    more = f"(?:{SPOT}*{word})" + "{0," + str(chain - 1) + "}"
    # A text of common words alone has no chain, only marks; it gets the signature of an empty one.
    chains = F.regexp_extract_all(marked, F.lit(f"^{SPOT}{SPOT}+$|{SPOT}(?=({word}{more}))"), F.lit(1))
    return F.sort_array(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, SPOT, "")))))


def as_text(signature_set: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits per signature."""
    return F.array_join(F.transform(signature_set, lambda s: F.lower(F.lpad(
        F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def likeness(one: Column, other: Column, most_times_longer: int = MOST_TIMES_LONGER) -> Column:
    """Jaccard likeness of two signature sets, from 0 to 1.

    It can't exceed the ratio of the sets' lengths, so sets of very different
    lengths are told apart without being compared.
    """
    short, long = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    return (F.when(long == 0, 1.0).when(short * most_times_longer < long, 0.0)
             .otherwise(shared / (short + long - shared)))


def with_key(docs: DataFrame) -> DataFrame:
    """``key`` (doc_id, hash of the text, code points) and ``text`` of every document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                                F.length(text).alias("n_chars")).alias("key"), text.alias("text"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """How far each fingerprint survives an edit, and how like it is to the next document's.

    The next document has the next smaller doc_id, and the first follows the last.
    The edited text has its second half replaced by the start of the next document.
    Returns ``doc_id, n_chars, edited, signatures, edited_signatures, near_edited, near_next``.

    Only keys are sorted.  Each text is then sent once to the document before it, cut
    to the part that replaces that one's second half, together with its fingerprint.
    """
    rows = with_key(docs)
    order = totals_before(rows.select("key").distinct(), "key", {}, following="previous")
    last = order.select(F.min("key")).scalar()
    order = order.select("key", F.coalesce("previous", last).alias("previous"))
    half = F.floor(F.col("previous.n_chars") / 2).cast("int")
    sent = rows.join(order, "key").select(F.col("previous").alias("key"), F.struct(
        F.substr("text", F.lit(1), half).alias("start"), signatures(F.col("text")).alias("signatures")).alias("next"))
    sent = sent.groupBy("key").agg(F.first("next").alias("next"))  # exact repeats send the same
    kept = F.col("key.n_chars") - F.floor(F.col("key.n_chars") / 2).cast("int")
    both = rows.join(sent, "key").select(
        "key", "next", signatures(F.col("text")).alias("signatures"),
        F.concat(F.substr("text", F.lit(1), kept), F.col("next.start")).alias("edited"))
    both = both.select("*", signatures(F.col("edited")).alias("edited_signatures"))
    return both.select("key.doc_id", F.col("key.n_chars").cast("long").alias("n_chars"), "edited", "signatures",
                       "edited_signatures", likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
                       likeness(F.col("signatures"), F.col("next.signatures")).alias("near_next"))
