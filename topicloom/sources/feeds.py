"""Landed feed payloads: checksums, decoding, body checks and item extraction.

A poll row holds the raw bytes a feed returned. Everything here is built from
Spark expressions, so a poll table of any size is processed in parallel:

* bytes are decoded by the charset in the XML declaration; single-byte
  charsets are decoded as Latin-1 and then mapped code point by code point with
  ``translate``, so no Python runs per row; a body in an unknown charset has no
  readable root and is quarantined as 'not_feed';
* the body is classified ('ok', 'empty', 'not_feed', 'truncated') from its root
  element and whether that element is closed;
* the body is cut into ``<item>`` / ``<entry>`` fragments, each parsed on its own
  by ``from_xml`` in permissive mode, so one broken item (a bare '&', an
  undefined entity) is rejected while its siblings survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIGH_BYTES = bytes(range(0x80, 0x100))
# Single-byte charsets and other names they are declared by.
SINGLE_BYTE = {
    "cp1251": ("windows-1251", "cp1251", "win-1251", "x-cp1251"),
    "koi8-r": ("koi8-r", "koi8r", "cskoi8r"),
    "koi8-u": ("koi8-u",),
    "cp866": ("ibm866", "cp866", "866"),
    "iso8859-5": ("iso-8859-5", "iso8859-5", "cyrillic"),
    "cp1252": ("windows-1252", "cp1252", "iso-8859-1", "latin1", "latin-1", "us-ascii", "ascii"),
    "iso8859-15": ("iso-8859-15", "latin-9"),
    "cp1250": ("windows-1250", "cp1250"),
    "iso8859-2": ("iso-8859-2", "latin2"),
}

_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                "excludeAttribute": "true", "ignoreSurroundingSpaces": "false"}
_XML_ATTR_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                     "excludeAttribute": "false", "ignoreSurroundingSpaces": "false"}

RSS_SCHEMA = ("title array<string>, link array<string>, pubDate array<string>, "
              "description array<string>, category array<string>, rubric array<string>, _corrupt string")
ATOM_SCHEMA = ("title array<string>, summary array<string>, updated array<string>, _corrupt string")
ATOM_LINK_SCHEMA = "link array<struct<_href: string>>, _corrupt string"

_ROOT_PATTERN = ("^[\\x{FEFF}\\s]*(?:<\\?(?s:.*?)\\?>\\s*|<!DOCTYPE[^>\\[]*(?:\\[[^\\]]*\\])?[^>]*>\\s*)*"
                 "<([A-Za-z_][A-Za-z0-9_.:-]*)")
_COMMENT_OR_CDATA = "(?s)<!--.*?-->|<!\\[CDATA\\[(.*?)\\]\\]>"


def declared_charset(content: Column | str) -> Column:
    """Lower-case charset named in the XML declaration, default 'utf-8'."""
    c = F.col(content) if isinstance(content, str) else content
    head = F.decode(F.substring(c, 1, 200), "ISO-8859-1")
    enc = F.lower(F.regexp_extract(head, "^[^>]*encoding\\s*=\\s*[\"']([A-Za-z0-9._-]+)[\"']", 1))
    return F.when(enc == "", F.lit("utf-8")).otherwise(enc)


def decode_body(content: Column | str) -> Column:
    """Body text decoded by its declared charset; NULL if the charset is unknown.

    A malformed UTF-8 sequence (a body cut inside a character) becomes U+FFFD
    instead of failing the job; such a body is then classified by its shape
    (usually 'truncated')."""
    c = F.col(content) if isinstance(content, str) else content
    charset = declared_charset(c)
    latin1 = F.decode(c, "ISO-8859-1")
    text = F.when(charset.isin("utf-8", "utf8"), F.make_valid_utf8(c.cast("string")))
    for codec, names in SINGLE_BYTE.items():
        text = text.when(charset.isin(*names), F.translate(latin1, _HIGH_BYTES.decode("latin-1"),
                                                           _HIGH_BYTES.decode(codec, errors="replace")))
    return text


def plain_markup(body: Column) -> Column:
    """Drop comments and write CDATA sections as escaped text, so that every '<' left is markup."""
    inside = F.regexp_extract_all(body, F.lit(_COMMENT_OR_CDATA), F.lit(1))
    escape = lambda t: F.replace(F.replace(F.replace(t, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
    pieces = F.zip_with(F.split(body, _COMMENT_OR_CDATA, -1), inside,
                        lambda gap, t: F.concat(gap, F.coalesce(escape(t), F.lit(""))))
    return F.when(F.contains(body, F.lit("<!")), F.array_join(pieces, "")).otherwise(body)


def snapshot_scan(polls: DataFrame, feed_list: DataFrame) -> DataFrame:
    """One row per poll: poll_id, feed_url, feed_pos, fetched_at, ok, checksum, n_bytes."""
    feeds = F.broadcast(feed_list.select("feed_url", F.col("feed_pos").alias("_list_pos")))
    p = polls.join(feeds, "feed_url", "left")
    return p.select("poll_id", "feed_url", F.coalesce("_list_pos", "feed_pos").cast("int").alias("feed_pos"),
                    "fetched_at", "ok", F.md5("content").alias("checksum"),
                    F.octet_length("content").cast("int").alias("n_bytes"))


def classify_bodies(polls: DataFrame) -> DataFrame:
    """Adds ``body`` (decoded text), ``root`` and ``body_status``:
    'ok', 'empty', 'not_feed' or 'truncated' (NULL for failed polls)."""
    # Every step is bound to a name. Otherwise a filter on the status would decode the body again for each mention of it.
    text = F.transform(F.array(decode_body("content")), plain_markup)[0]
    root = lambda body: F.lower(F.regexp_extract(F.coalesce(body, F.lit("")), _ROOT_PATTERN, 1))
    rooted = F.transform(F.array(F.when(F.col("content").isNotNull(), text)), lambda body: F.struct(body.alias("body"), root(body).alias("root")))

    def status(doc: Column) -> Column:
        closed = F.when(doc["root"] == "rss", doc["body"].rlike("(?i)</rss\\s*>")).otherwise(doc["body"].rlike("(?i)</feed\\s*>"))
        return (F.when(~F.col("ok") | F.col("content").isNull(), F.lit(None).cast("string"))
                .when(F.octet_length("content") == 0, "empty")
                .when(~doc["root"].isin("rss", "feed"), "not_feed")
                .when(~closed, "truncated")
                .otherwise("ok"))

    judged = F.transform(rooted, lambda doc: F.struct(doc["body"].alias("body"), doc["root"].alias("root"), status(doc).alias("body_status")))
    return polls.withColumn("_doc", judged[0]).select(*polls.columns, "_doc.body", "_doc.root", "_doc.body_status")


def poll_status(polls: DataFrame) -> DataFrame:
    """poll_id, feed_url, fetched_at, ok, body_status, ``good`` (a complete feed document) and the body's checksum."""
    good = F.col("ok") & F.coalesce(F.col("body_status") == "ok", F.lit(False))
    return classify_bodies(polls).select("poll_id", "feed_url", "fetched_at", "ok", "body_status", good.alias("good"), F.md5("content").alias("checksum"))


def _fragments(body: Column, tag: str) -> Column:
    return F.regexp_extract_all(body, F.lit(f"(?s)<{tag}(?:\\s[^>]*)?>.*?</{tag}\\s*>|<{tag}(?:\\s[^>]*)?/>"), 0)


def item_fragments(bodies: DataFrame) -> DataFrame:
    """One row per item or entry of every complete body:
    the body columns plus dialect ('rss'/'atom'), item_pos and fragment."""
    frag = F.when(F.col("root") == "rss", _fragments(F.col("body"), "item")).otherwise(
        _fragments(F.col("body"), "entry"))
    # Bodies without items are dropped behind the explode: a filter before it would cut them into items twice.
    return (bodies.select("*", F.posexplode_outer(F.when(F.col("body_status") == "ok", frag)).alias("item_pos", "fragment"))
            .where(F.col("item_pos").isNotNull())
            .withColumn("dialect", F.when(F.col("root") == "rss", "rss").otherwise("atom"))
            .drop("body", "content"))


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def parse_fragments(frags: DataFrame) -> DataFrame:
    """Adds parsed fields to item fragments: title, link, published,
    description, category (RSS rule), has_category, and ``bad`` for broken markup."""
    rss = F.from_xml("fragment", RSS_SCHEMA, _XML_OPTIONS)
    atom = F.from_xml("fragment", ATOM_SCHEMA, _XML_OPTIONS)
    atom_link = F.from_xml("fragment", ATOM_LINK_SCHEMA, _XML_ATTR_OPTIONS)
    f = frags.withColumn("_r", F.when(F.col("dialect") == "rss", rss)).withColumn(
        "_a", F.when(F.col("dialect") == "atom", atom)).withColumn(
        "_al", F.when(F.col("dialect") == "atom", atom_link))
    is_rss = F.col("dialect") == "rss"
    bad = F.when(is_rss, F.col("_r._corrupt").isNotNull()).otherwise(
        F.col("_a._corrupt").isNotNull() | F.col("_al._corrupt").isNotNull())
    category = F.when(F.col("_r.category").isNotNull(), F.coalesce(_first(F.col("_r.category")), F.lit(""))) \
        .otherwise(F.coalesce(_first(F.col("_r.rubric")), F.lit("")))
    return (f.withColumn("bad", bad)
            .withColumn("title", F.when(is_rss, _first(F.col("_r.title"))).otherwise(_first(F.col("_a.title"))))
            .withColumn("link", F.when(is_rss, _first(F.col("_r.link")))
                        .otherwise(_first(F.col("_al.link"))["_href"]))
            .withColumn("published", F.when(is_rss, _first(F.col("_r.pubDate")))
                        .otherwise(_first(F.col("_a.updated"))))
            .withColumn("description", F.when(is_rss, _first(F.col("_r.description")))
                        .otherwise(_first(F.col("_a.summary"))))
            .withColumn("category", F.when(is_rss, category))
            .drop("_r", "_a", "_al"))


def parsed_items(polls: DataFrame) -> DataFrame:
    """All items and entries of complete bodies with their parsed fields."""
    return parse_fragments(item_fragments(classify_bodies(polls)))


def rss_items(polls: DataFrame) -> DataFrame:
    """Article rows of well-formed RSS items: missing fields are ''."""
    return rss_rows(parsed_items(polls))


def rss_rows(parsed: DataFrame) -> DataFrame:
    """Article rows of the well-formed RSS items among parsed fragments."""
    items = parsed.where((F.col("dialect") == "rss") & ~F.col("bad"))
    e = F.lit("")
    return items.select("poll_id", F.col("item_pos").cast("int").alias("item_pos"),
                        F.coalesce("title", e).alias("title"), F.coalesce("link", e).alias("link"),
                        F.coalesce("published", e).alias("published"),
                        F.coalesce("description", e).alias("description"),
                        F.coalesce("category", e).alias("category"),
                        F.col("feed_url").alias("source"), "fetched_at", "feed_url")


def feed_entries(polls: DataFrame) -> DataFrame:
    """Serving-side entries of RSS and Atom bodies; missing fields are NULL."""
    items = parsed_items(polls).where(~F.col("bad"))
    return items.select("poll_id", F.col("item_pos").cast("int").alias("entry_pos"), "feed_url",
                        "title", "link", "description", "published")


def rejected(polls: DataFrame) -> DataFrame:
    """Quarantine rows: unreadable bodies (item_pos NULL) and broken items."""
    bodies = classify_bodies(polls)
    return rejected_rows(bodies, parse_fragments(item_fragments(bodies)))


def rejected_rows(bodies: DataFrame, parsed: DataFrame) -> DataFrame:
    """Quarantine rows from classified bodies and their parsed fragments."""
    bad_bodies = bodies.where(F.col("body_status").isin("empty", "not_feed", "truncated")).select(
        "poll_id", F.lit(None).cast("int").alias("item_pos"), "feed_url", F.col("body_status").alias("reason"))
    items = parsed.where(F.col("bad")).select(
        "poll_id", F.col("item_pos").cast("int").alias("item_pos"), "feed_url", F.lit("bad_item").alias("reason"))
    return bad_bodies.unionByName(items)
