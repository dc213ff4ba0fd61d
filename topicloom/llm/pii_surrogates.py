"""Personal data replaced by keyed surrogates of the same type, format, gender and script.

Every distinct entity of the corpus gets one surrogate, derived from a secret and the
entity itself, so all mentions of it stay linked, however they are written. Names are found behind a title; where a
document has such a name, it is also replaced wherever it stands alone. Surrogates that two
entities would share, or that are themselves an entity of the corpus, are drawn again
until all differ. Short addresses and names would run out of surrogates of their length, so
these grow by a letter with each further draw.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.sources import storage

# Titles that announce a name, by the gender they tell.
TITLES = {"f": "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|г-жа|госпожа", "m": "Mr|Herr|Señor|Monsieur|г-н|господин", "n": "Dr|Prof"}
NAME = r"(?:[DLO]['’])?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)*+"
NAMED = rf"(?<![\p{{L}}])(?:{'|'.join(TITLES.values())})\.? {NAME}(?: {NAME})?"
KINDS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "number": r"(?<![\w])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\w)"  # phone
              r"|(?<!\w)\+\d{1,3}(?:[ ./-]?(?:\(\d{1,4}\)|\d{1,4})){2,5}\d{0,6}(?!\w)"  # phone with country code
              r"|(?<![\w.])0[1-9](?:[ .-]?\d\d){4}(?![\w])"  # French phone
              r"|(?<![\w.])[6-9]\d\d(?: \d{3}){2}(?! ?\w)|(?<![\w.])[6-9]\d\d(?: \d\d){3}(?! ?\d)"  # Spanish phone
              r"|(?<![\w.])(?:\(0\d{2,4}\)|0\d{2,4}) ?[ /-] ?\d{3,8}(?:[ -]\d{2,5}){0,2}(?!\w)"  # German phone
              r"|(?<!\w)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)"  # payment card
              r"|(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)",  # social security
    "person": NAMED,
}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())
# Also every capitalised word that isn't the start of an address: it may be a name that the document has behind a title.
ANY_OR_NAME = rf"{ANY}|(?<!\p{{L}}){NAME}(?!\S{{0,64}}@)"
# Country code, or the zero that stands for it within the country; social security numbers have neither.
PREFIX = r"^\+(?:[17]|\d\d)[ ./-]*(?:\(0\))?|^\(?0(?!\d\d-\d\d-\d{4}$)"
# Letters of invented names by script: consonants and vowels take turns.
SCRIPTS = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу")}
MAX_DRAWS = 50
# Draws of an address or name at its own length; later ones are longer.
DRAWS_OF_LENGTH = 3


def _kind(value: Column) -> Column:
    """Type of a match; NULL for numbers as long as a card's whose check digit is wrong."""
    digits = F.regexp_replace(value, r"\D", "")
    kind = reduce(lambda found, k: found.when(value.rlike(f"^(?:{KINDS[k]})$"), k), list(KINDS)[1:], F.when(value.rlike(f"^(?:{KINDS['email']})$"), "email"))
    return F.when((kind != "number") | (F.length(digits) <= 13) | F.expr("luhn_check(regexp_replace(value, '[^0-9]', ''))"), kind)


def _pick(alphabet: str, draw: Column) -> Column:
    return F.substring(F.lit(alphabet), F.pmod(draw, F.lit(len(alphabet))).cast("int") + 1, F.lit(1))


def _parts(value: Column, kind: Column) -> Column:
    """What identifies an entity: the address, the digits without country code, or each word of a name, with the gender that the title gives a first name."""
    gender = F.when(value.rlike(f"^(?:{TITLES['f']})\\b"), "f").when(value.rlike(f"^(?:{TITLES['m']})\\b"), "m")
    words = F.split(F.lower(F.regexp_replace(value, r"^\S+ ", "")), " ")
    part = lambda text, of=F.lit(None).cast("string"): F.struct(text.alias("part"), of.alias("gender"))
    named = F.transform(words, lambda w, i: part(w, F.when(i < F.size(words) - 1, gender)))
    digits = F.regexp_replace(F.regexp_replace(value, PREFIX, ""), r"\D", "")
    return F.when(kind == "person", named).otherwise(F.array(part(F.when(kind == "number", digits).otherwise(F.lower(value)))))


def _draw(secret: str, kind: Column, part: Column, gender: Column, attempt: int) -> Column:
    """Surrogate of one part: as long as the part in the first draws, with digits for digits and letters of its script for letters."""
    more = F.lit("a" * max(0, attempt + 1 - DRAWS_OF_LENGTH))
    digest = F.sha2(F.concat_ws("|", F.lit(secret), kind, part, F.lit(attempt)), 256)
    draw = lambda i: F.conv(F.substring(digest, F.pmod(i, F.lit(16)) * 4 + 1, F.lit(4)), 16, 10).cast("long") + i
    spell = lambda text, one: F.array_join(F.transform(F.split(text, ""), one), "")
    local = F.concat(F.substring_index(part, "@", 1), more)
    email = F.concat(spell(local, lambda c, i: F.when(c.rlike("[0-9]"), _pick("0123456789", draw(i))).when(c.rlike("[a-z]"), _pick("abcdefghijklmnopqrstuvwxyz", draw(i))).otherwise(c)),
                     F.lit("@mail"), F.pmod(draw(F.lit(15)), F.lit(10)).cast("string"), F.lit(".example.org"))
    ip = F.array_join(F.transform(F.split(part, r"\."), lambda c, i: (F.pmod(draw(i), F.lit(254)) + 1).cast("string")), ".")
    keep = F.when(F.length(part) > 13, 1).otherwise(0)  # the first digit of a card tells its issuer
    number = spell(part, lambda c, i: F.when(i < keep, c).otherwise(_pick("0123456789", draw(i))))
    stem = F.substring(number, F.lit(1), F.length(part) - 1)
    number = F.when(keep == 1, F.array_max(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.when(
        F.call_function("luhn_check", F.concat(stem, d.cast("string"))), F.concat(stem, d.cast("string")))))).otherwise(number)
    word = F.concat(part, more)

    def name(consonants: str, vowels: str) -> Column:
        body = spell(word, lambda c, i: F.when(i % 2 == 0, _pick(consonants, draw(i))).otherwise(_pick(vowels, draw(i))))
        return F.when(gender == "f", F.concat(body, F.lit(vowels[0]))).when(gender == "m", F.concat(body, _pick(consonants, draw(F.lit(14))))).otherwise(body)

    person = F.when(word.rlike(r"\p{IsCyrillic}"), name(*SCRIPTS["cyrillic"])).otherwise(name(*SCRIPTS["latin"]))
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "number", number).otherwise(person)


def draw_surrogates(parts: DataFrame, secret: str) -> DataFrame:
    """One surrogate for each row (kind, part, gender): (kind, part, surrogate), no two alike and none a real part."""
    left, taken = parts, None
    for attempt in range(MAX_DRAWS):
        drawn = left.withColumn("surrogate", _draw(secret, F.col("kind"), F.col("part"), F.col("gender"), attempt))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("part").alias("part"))
        free = first.join(parts.select("kind", F.col("part").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if taken is not None:
            free = free.join(taken.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        free = storage.materialize(free.select("kind", "part", "surrogate"), "surrogates")
        taken = free if taken is None else taken.union(free)
        left = storage.materialize(left.join(free, ["kind", "part"], "left_anti"), "left")
        if left.isEmpty():
            return taken
    raise ValueError("the corpus has more numbers of one format than that format can tell apart")


def _cased(like: Column, name: Column) -> Column:
    """A name in capitals if ``like`` is, else with a capital first."""
    return F.when(like == F.upper(like), F.upper(name)).otherwise(F.initcap(name))


def _render(value: Column, kind: Column, surrogates: Column) -> Column:
    """What to write for a value, with its capitals, separators and title, and for each lower-case word of a name: an array of (value, written)."""
    one = surrogates[0]
    behind = lambda i: F.length(F.regexp_replace(F.substring(value, i + 1, F.lit(1 << 20)), r"\D", ""))  # digits from here on
    digit = lambda c, i: F.when(c.rlike("[0-9]") & (behind(i) <= F.length(one)), F.substring(one, -behind(i), F.lit(1))).otherwise(c)
    number = F.array_join(F.transform(F.split(value, ""), digit), "")
    title = F.regexp_extract(value, r"^\S+ ", 0)
    words = F.split(F.regexp_replace(value, r"^\S+ ", ""), " ")
    person = F.concat(title, F.array_join(F.zip_with(words, surrogates, _cased), " "))
    address = F.when(value == F.upper(value), F.upper(one)).otherwise(one)
    entry = lambda v, w: F.struct(v.alias("value"), w.alias("written"))
    whole = F.array(entry(value, F.when(kind == "number", number).when(kind == "person", person).otherwise(address)))
    return F.when(kind == "person", F.concat(whole, F.zip_with(F.transform(words, F.lower), surrogates, entry))).otherwise(whole)


def replace_pii(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text", replaced: str = "replaced") -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and social security numbers and names in every whole text.

    A name is known by a title before it, and is then replaced in the whole document. A word has the same surrogate
    under every title and as first or last name. Phone numbers are found with a country code and in the usual
    forms of the United States, Germany, France and Spain.

    All rows and columns come back; ``replaced``, which takes the place of a column of that name, counts the
    mentions. The same ``secret`` gives the same surrogates for the same corpus. A NULL text stays NULL; texts
    without personal data are unchanged; equal rows get equal results; NULL keys are allowed.
    """
    docs = docs.drop(replaced)
    body = F.col(text).cast("string")
    mark = [F.col(key).cast("string").alias("key"), F.xxhash64(body).alias("mark")]
    found = storage.materialize(docs.select(*mark, F.regexp_extract_all(body, F.lit(ANY), F.lit(0)).alias("values"))
                                .filter(F.size("values") > 0).distinct(), "found")
    mentions = found.select("key", "mark", F.explode(F.array_distinct("values")).alias("value"))
    values = mentions.select("value").distinct().withColumn("kind", _kind(F.col("value"))).filter("kind is not null")
    values = storage.materialize(values.select("value", "kind", F.posexplode(_parts(F.col("value"), F.col("kind"))).alias("place", "own"))
                                 .select("value", "kind", "place", "own.*"), "values")
    # A first name seen with titles of both genders has none.
    gender = F.when(F.min("gender") == F.max("gender"), F.min("gender"))
    surrogates = draw_surrogates(storage.materialize(values.groupBy("kind", "part").agg(gender.alias("gender")), "parts"), secret)
    named = values.join(surrogates, ["kind", "part"]).groupBy("value", "kind").agg(
        F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("parts"))
    written = storage.materialize(named.select("value", _render(F.col("value"), F.col("kind"), F.col("parts.surrogate")).alias("entries")), "written")
    per_text = mentions.join(written, "value").groupBy("key", "mark").agg(
        F.map_from_entries(F.array_distinct(F.flatten(F.collect_list("entries")))).alias("written"))
    rows = docs.select(F.struct("*").alias("row"), *mark, body.alias("body"))
    joined = rows.join(per_text.withColumnsRenamed({"key": "its_key", "mark": "its_mark"}),
                       F.col("key").eqNullSafe(F.col("its_key")) & F.col("mark").eqNullSafe(F.col("its_mark")), "left")
    written = lambda v: F.coalesce(F.element_at("written", v), _cased(v, F.element_at("written", F.lower(v))))
    values = F.when(F.col("written").isNotNull(), F.regexp_extract_all("body", F.lit(ANY_OR_NAME), F.lit(0)))
    hits = joined.select("row", "body", F.transform(values, lambda v: F.struct(v.alias("value"), written(v).alias("written"))).alias("hits"))
    pieces = F.zip_with(F.split("body", ANY_OR_NAME, -1), "hits", lambda gap, hit: F.concat(gap, F.coalesce(hit.written, hit.value, F.lit(""))))
    new = F.when(F.col("hits").isNull(), F.col("body")).otherwise(F.array_join(pieces, ""))
    count = F.when(F.col("hits").isNull(), 0).otherwise(F.size(F.filter("hits", lambda h: h.written.isNotNull())))
    columns = [new.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns]
    return hits.select(*columns, count.alias(replaced))


def documents_without_pii(spark: SparkSession, data_dir: str, secret: str = "change-me") -> DataFrame:
    """All documents with their personal data replaced; set ``secret`` to a value of your own."""
    return replace_pii(spark.read.parquet(f"{data_dir}/documents.parquet"), secret)
