"""Document fingerprints by order MinHash.

MinHash over word runs sees which runs two texts share but not their order. Here each run of ``K``
tokens gets its occurrence number, so repeats count, and is hashed. The hashes are dealt to 64
slots; each slot keeps its two smallest runs, puts them back into text order and hashes the pair.
Two texts agree in a slot only if they share both runs in the same order, so moving, adding or
deleting text lowers the likeness much as it raises the edit distance.

Every step is an array expression on the document's own row. To compare each document with the next
one, rows are shuffled once into ranges of ids, and a range also gets the first row of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailrake.llm.ranges import with_range
from mailrake.llm.text import indices, let

# Up to eight characters of a word, or one Japanese or Chinese character.
TOKEN = r"[^\x20\x09-\x0D぀-ヿ㐀-鿿]{1,8}|[぀-ヿ㐀-鿿]"
K = 2
# A run is one long: its hash above, its position in the low 23 bits. Of the mixed hash, the top 6 of
# 63 bits are the slot. Tokens beyond the last position count as being there, in no order among themselves.
POSITION = (1 << 23) - 1
SLOT_SHIFT = 57


def positioned_runs(tokens: Column) -> Column:
    """A sorted array of longs, one per run of ``K`` tokens; fewer tokens are one run."""
    n = F.greatest(F.size(tokens) - (K - 1), F.least(F.size(tokens), F.lit(1)))

    def run(i: Column) -> Column:
        return F.xxhash64(F.slice(tokens, i + 1, K)).bitwiseAND(F.lit(~POSITION)).bitwiseOR(F.least(i, F.lit(POSITION)))

    return F.sort_array(F.transform(indices(n), run))


def numbered_runs(runs: Column) -> Column:
    """The runs with their occurrence numbers mixed into the hashes, sorted by slot and hash."""

    def code(i: Column) -> Column:
        return F.get(runs, i).bitwiseAND(F.lit(~POSITION))

    def mix(run: Column, occurrence: Column) -> Column:
        mixed = F.shiftrightunsigned(F.xxhash64(run.bitwiseAND(F.lit(~POSITION)), occurrence), 1)
        return mixed.bitwiseAND(F.lit(~POSITION)).bitwiseOR(run.bitwiseAND(F.lit(POSITION)))

    def groups(firsts: Column) -> Column:
        def group(first: Column, g: Column) -> Column:
            end = F.coalesce(F.get(firsts, g + 1), F.size(runs))
            return F.transform(F.slice(runs, first + 1, end - first), mix)

        return F.flatten(F.transform(firsts, group))

    firsts = F.filter(indices(F.size(runs)), lambda i: ~code(i).eqNullSafe(code(i - 1)))
    return F.sort_array(let(firsts, groups))


def slot(run: Column) -> Column:
    return F.shiftright(run, SLOT_SHIFT)


def smallest_two(runs: Column) -> Column:
    return F.filter(runs, lambda run, i: ~slot(run).eqNullSafe(slot(F.get(runs, i - 2))))


def ordered_pairs(chosen: Column) -> Column:
    """For each slot with runs, its number and 16 bits of the hash of its runs in text order."""

    def pair(run: Column, i: Column) -> Column:
        other = F.get(chosen, i + 1)
        partner = F.when(slot(other) == slot(run), other)
        position = lambda x: x.bitwiseAND(F.lit(POSITION))
        code = lambda x: F.shiftright(x, 23)
        swapped = position(partner) < position(run)
        both = F.when(swapped, F.xxhash64(code(partner), code(run))).otherwise(F.xxhash64(code(run), code(partner)))
        first = ~slot(run).eqNullSafe(slot(F.get(chosen, i - 1)))
        return F.when(first, F.shiftleft(slot(run), 16).bitwiseOR(both.bitwiseAND(F.lit(0xFFFF))))

    return F.array_compact(F.transform(chosen, pair))


def signature(text: Column) -> Column:
    """The text's signature, one long for each slot that has runs; none for NULL and blank texts."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), 0)
    return let(let(let(let(tokens, positioned_runs), numbered_runs), smallest_two), ordered_pairs)


def as_text(signature: Column) -> Column:
    """A signature as six hexadecimal digits for each slot."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two signatures agree, of those that either has; 1 if both have none."""
    slots = lambda s: F.transform(s, lambda x: F.shiftright(x, 16))
    either = F.size(F.array_union(slots(a), slots(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``signature`` of each document, and the same of the next by ascending id.

    The last is followed by the first. Rows that repeat an id follow each other.
    """
    rows = with_range(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", "range")
    firsts = [(r["range"], r["doc_id"]) for r in rows.groupBy("range").agg(F.min("doc_id").alias("doc_id")).orderBy("range").collect()]
    # The first document of each range also ends the range before, that of the first range the last.
    before = [(doc_id, firsts[i - 1][0]) for i, (_, doc_id) in enumerate(firsts)]
    ends = docs.sparkSession.createDataFrame(before, "doc_id long, range double")
    wanted = [doc_id for doc_id, _ in before if doc_id is not None]
    heads = rows.drop("range").where(F.col("doc_id").isin(wanted) | F.col("doc_id").isNull()).groupBy("doc_id").agg(F.min("text").alias("text"))
    same = heads["doc_id"].eqNullSafe(ends["doc_id"])
    borrowed = heads.join(F.broadcast(ends), same).select(heads["doc_id"], "text", "range", F.lit(True).alias("borrowed"))
    both = rows.select("doc_id", "text", "range", F.lit(False).alias("borrowed")).unionByName(borrowed)
    signed = both.withColumn("signature", signature(F.col("text")))
    order = Window.partitionBy("range").orderBy("borrowed", "doc_id", "text")
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in ("text", "signature")]
    return signed.select("doc_id", "text", "signature", "borrowed", *following).where("not borrowed").drop("borrowed")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of the text with its second half replaced, and their likeness.

    The replacement is the beginning of the next document's text. NULL texts count as empty.
    Other columns are ignored. An empty table gives an empty table.
    """
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left("next_text", half))
    pairs = with_next(docs).select("doc_id", n.cast("long").alias("n_chars"), "signature", "next_signature", edited.alias("edited"))
    signed = pairs.withColumn("edited_signature", signature(F.col("edited")))
    return signed.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
