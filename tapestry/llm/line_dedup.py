"""Removing lines that an earlier line repeats, word for word or but for one word.

Every line has an id made of two hashes of its words.  Lines with equal ids are one
distinct line, and its first occurrence stays.  Lines that differ by one word are
found by their deletion neighbourhood: each distinct line gives one hashed key for
every way to leave out a word, and lines that differ by one word share a key.

Two lines that differ by one word are equal in their first or in their second half.
So only lines that share a half with another distinct line give keys; this loses no
pair.  Groups of equal keys are reduced to their earliest line, never to pairs, and
the words of each match are compared at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapestry.llm.staging import beside, grouped, saved
from tapestry.llm.text import once, words

#: Shorter lines are compared word for word only, as one word is a large part of them.
LEAST_WORDS = 10
#: Lines of one or two words, such as brackets and list marks, repeat by chance and stay.
LEAST_REPEATED = 3


def _documents(docs: DataFrame, *more: Column) -> DataFrame:
    """The document's key: its id and a digest of its text, as ids may repeat."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), *more)


def _halves(word: Column) -> Column:
    """Keys of the line's halves, for partners that are as long or one word longer or shorter."""
    n = F.size(word)
    head = lambda k: F.xxhash64(F.lit(0), F.slice(word, F.lit(1), k))
    tail = lambda k: F.xxhash64(F.lit(1), F.slice(word, n - k + 1, k))
    half = lambda x: F.floor(x / 2).cast("int")
    return F.array_distinct(F.array(head(half(n)), head(half(n - 1)), tail(half(n + 1)), tail(half(n))))


def occurrences(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, digest, line (from 0), id and half keys of every line that can repeat another.

    Lines under `least_words` words have no half keys, so only equal lines match them.
    """
    content = F.posexplode(F.split("text", "\n")).alias("line", "content")
    rows = _documents(docs, content).withColumn("words", once(words(F.col("content")))).filter(F.size("words") >= min(least_words, LEAST_REPEATED))
    line_id = F.struct(F.xxhash64("words").alias("a"), F.xxhash64(F.lit(2), "words").alias("b"))
    return rows.select("doc_id", "digest", "line", line_id.alias("id"), F.when(F.size("words") >= least_words, _halves(F.col("words"))).alias("halves"))


def _wanted_words(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """id, place and words of the distinct lines that share a half with another one."""
    halves = lines.select("id", F.explode("halves").alias("half"))
    shared = saved(halves.groupBy("half").agg(F.count("*").alias("many")).filter("many > 1"), "halves")
    wanted = grouped(halves, shared, "half").select("id").distinct()
    places = lines.select("id", "place").join(wanted, "id")
    by_document = places.groupBy("place.doc_id", "place.digest").agg(F.collect_list(F.struct("place.line", "id", "place")).alias("found"))
    texts = beside(_documents(docs, F.col("text")), saved(by_document, "wanted"), ("doc_id", "digest"), "inner")
    content = F.split("text", "\n")
    found = texts.select(F.explode(F.transform("found", lambda x: F.struct(x["id"].alias("id"), x["place"].alias("place"), F.get(content, x["line"]).alias("content")))).alias("x"))
    return saved(found.select("x.*").dropDuplicates(["id"]).select("id", "place", words(F.col("content")).alias("words")), "wanted-words")


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """key, role and place for the whole line and for every line with a word left out.

    A line's hash is the exclusive or of its words' hashes with their positions, so a
    running one gives all variants in a single pass over the words.  The place names the
    distinct line, and words are shuffled as one hash each.
    """
    at = lambda shift: F.xxhash64("word", F.col("i") - shift)
    line = Window.partitionBy("place")
    before = line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    rows = lines.select("place", F.posexplode(F.transform("words", lambda w: F.xxhash64(w))).alias("i", "word"))
    rows = rows.repartition("place").select("place", "i", at(0).alias("here"), at(1).alias("moved"))
    rows = rows.withColumn("change", F.coalesce(F.bit_xor(F.col("here").bitwiseXOR(F.col("moved"))).over(before), F.lit(0)))
    rows = rows.withColumn("all_moved", F.bit_xor("moved").over(line)).withColumn("whole", F.bit_xor("here").over(line))
    without = F.col("all_moved").bitwiseXOR(F.col("moved")).bitwiseXOR(F.col("change"))
    variant = lambda key, role: F.struct(key.alias("key"), F.lit(role).alias("role"))
    keys = F.array(variant(F.xxhash64(without, "i"), "replaced"), variant(without, "longer"))
    keys = F.when(F.col("i") == 0, F.concat(keys, F.array(variant(F.col("whole"), "shorter")))).otherwise(keys)
    return rows.select("place", F.explode(keys).alias("x")).select("place", "x.*")


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether the word lists are equal after their first difference, but for one word."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    rest = lambda x, skip: F.slice(x, differs + skip, F.size(x))
    more = F.size(a) - F.size(b)
    return (differs > 0) & F.when(more == 0, rest(a, 1) == rest(b, 1)).when(more == 1, rest(a, 1) == rest(b, 0)).when(more == -1, rest(a, 0) == rest(b, 1)).otherwise(False)


def near_repeats(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids of distinct lines that differ by one word from a line that begins earlier."""
    texts = _wanted_words(docs, lines)
    keys = saved(_neighbourhood(texts), "variants")
    shared = saved(keys.groupBy("key").agg(F.count("*").alias("many")).filter("many > 1"), "shared-keys")
    keys = saved(grouped(keys, shared, "key"), "shared-variants")
    earliest = lambda role: F.min(F.when(F.col("role") == role, F.col("place"))).alias(role)
    groups = keys.groupBy("key").agg(F.count("*").alias("many"), *map(earliest, ("replaced", "longer", "shorter")))
    groups = saved(groups.filter("replaced is not null or (longer is not null and shorter is not null)"), "variant-groups")
    partner = F.when(F.col("role") == "replaced", F.col("replaced")).when(F.col("role") == "longer", F.col("shorter")).otherwise(F.col("longer"))
    pairs = grouped(keys.drop("many"), groups, "key").select("place", partner.alias("other")).filter("other < place").distinct()
    pairs = pairs.join(texts.select("place", "id", "words"), "place").join(texts.select(F.col("place").alias("other"), F.col("words").alias("other_words")), "other")
    return pairs.filter(_one_word_apart(F.col("words"), F.col("other_words"))).select("id").distinct()


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, digest and the numbers of the lines that an earlier line repeats."""
    found = saved(occurrences(docs, least_words), "lines")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest", "line")
    lines = found.groupBy("id").agg(F.min(place).alias("place"), F.count("*").alias("many"), F.first("halves").alias("halves"))
    lines = saved(lines, "distinct-lines")
    near = near_repeats(docs, lines).withColumn("near", F.lit(True))
    repeats = lines.drop("halves").join(near, "id", "left").filter("many > 1 or near")
    repeats = saved(repeats.select("id", "many", "near", F.col("place").alias("first")), "repeats")
    gone = grouped(found.select("id", place.alias("place")), repeats, "id").filter("near or place != first")
    return gone.groupBy("place.doc_id", "place.digest").agg(F.collect_set("place.line").alias("lines"))


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """All documents, with every column, less the lines that an earlier line repeats.

    Earlier means a lower doc_id, null last, or a lower line of the same text.  A line
    repeats another if their words are equal or differ by one word replaced, added or
    left out; white space does not count.  Lines under `least_words` words repeat equal
    lines only, and lines of one or two words stay.  Null texts stay null.  Rows equal in
    doc_id and text are treated alike, so their first occurrences stay in each.  An empty
    table gives no rows.
    """
    gone = saved(repeated_lines(docs, least_words), "repeated-lines")
    rows = _documents(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    rows = beside(rows, gone, ("doc_id", "digest"))
    text = F.col("document.text")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("lines", i)), "\n")
    text = F.when(F.col("lines").isNull(), text).otherwise(left)
    return rows.select(F.col("document").withField("text", text).alias("document")).select("document.*")
