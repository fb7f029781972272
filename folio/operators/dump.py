"""Parse a catalogue dump: lines, records, products, reviews, links, categories, rejects.

The dump is a set of text files; a record runs from one ``Id:`` line to the next.
Every operator here starts from dump lines ``(source_file, line_no, text)`` and works
line by line wherever it can, so no record, file or product is ever gathered into a
single task:

* ``key_lines`` gives every line the line number of its record's ``Id:`` line. Each
  file is cut into fixed-size chunks of lines; a running maximum inside each chunk and
  a carry-over from the chunks before it (a table with one row per chunk) find the
  record start, so a huge file is still spread over many tasks.
* ``flag_lines`` is enough where only whether a line belongs to a record matters: every line
  after a file's first ``Id:`` line does. A table with one row per file tells, so the text of
  the dump is not shuffled.
* ``analyse_lines`` classifies each stripped line by its first matching prefix and
  extracts the values, the review fields and any reject reason, all in one projection.
* Record-level values (the last ASIN line wins, and so on) are aggregations keyed by
  record, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import review_line as RL
from folio.functions.text import int_overflow, label_value, split_ws, strict_int, strict_long, strip
from folio.session import broadcast_if_small, in_small_tasks, materialize

# Lines per ordering chunk of a file; bounds the rows one window task sees, and lets
# several tasks share a file of average size.
LINE_CHUNK = 1 << 16

# Line prefixes in the order they are tested (case-sensitive, on the stripped line).
PREFIXES = [("Id:", "id"), ("ASIN:", "asin"), ("title:", "title"), ("group:", "group"),
            ("salesrank:", "salesrank"), ("similar:", "similar"), ("|", "path")]
LABELS = {kind: prefix for prefix, kind in PREFIXES if prefix != "|"}
FIELD_KINDS = ["asin", "title", "group", "salesrank", "similar", "path"]

# Reasons a dump line is rejected, in the order they are tested.
REJECT_REASONS = ["bad_id", "orphan_line", "int_overflow", "bad_date", "no_match"]

_BIG = 1 << 30


def _kind(line: Column) -> Column:
    expr = None
    for prefix, kind in PREFIXES:
        cond = line.startswith(prefix)
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr.otherwise("other")


def _classified(lines: DataFrame) -> DataFrame:
    return (lines.select("source_file", "line_no", strip(F.col("text")).alias("line"))
            .withColumn("kind", _kind(F.col("line"))))


def flag_lines(lines: DataFrame) -> DataFrame:
    """Strip and classify each line and tell whether it is ``in_record``.

    Input: ``source_file, line_no, text``. Output adds ``line`` (stripped), ``kind`` and
    ``in_record``.
    """
    first = (lines.where(strip(F.col("text")).startswith("Id:")).groupBy("source_file")
             .agg(F.min("line_no").alias("first_id")))
    return (_classified(lines).join(broadcast_if_small(materialize(first)), "source_file", "left")
            .withColumn("in_record", F.coalesce(F.col("line_no") >= F.col("first_id"), F.lit(False))).drop("first_id"))


def key_lines(lines: DataFrame, chunk_lines: int = LINE_CHUNK) -> DataFrame:
    """Strip and classify each line and find the ``Id:`` line that starts its record.

    Input: ``source_file, line_no, text``. Output adds ``line`` (stripped), ``kind``,
    ``in_record`` and ``id_line_no``, which is NULL for lines before the first ``Id:`` line of
    a file.
    """
    base = _classified(lines).withColumn("chunk", F.expr(f"line_no div {int(chunk_lines)}"))
    id_no = F.when(F.col("kind") == "id", F.col("line_no"))
    before = Window.partitionBy("source_file").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = (base.groupBy("source_file", "chunk").agg(F.max(id_no).alias("last_id"))
             .select("source_file", "chunk", F.max("last_id").over(before).alias("carry")))
    running = Window.partitionBy("source_file", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Lines are wide: a task gets a quarter of the usual number of rows.
    spread = in_small_tasks(base, 4 * lines.count(), "source_file", "chunk")
    return (spread.join(carry, ["source_file", "chunk"])
            .withColumn("id_line_no", F.coalesce(F.max(id_no).over(running), F.col("carry")))
            .withColumn("in_record", F.col("id_line_no").isNotNull()).drop("chunk", "carry"))


def _value(kind: Column, line: Column) -> Column:
    expr = None
    for name, label in LABELS.items():
        cond = kind == name
        expr = F.when(cond, label_value(line, label)) if expr is None else expr.when(
            cond, label_value(line, label))
    return expr


def analyse_lines(keyed: DataFrame) -> DataFrame:
    """Per line: label value, review fields and the reject reason, in one projection.

    Adds the columns ``value, customer_id, review_date, rating, votes, helpful, is_review,
    reason`` to those of ``key_lines`` or ``flag_lines``.
    """
    kind, line, in_record = F.col("kind"), F.col("line"), F.col("in_record")
    df = keyed.withColumn("value", _value(kind, line))
    df = df.withColumn("match", F.when(kind == "other", RL.review_match(line)).otherwise(""))
    matched = F.col("match") != ""
    df = (df.withColumn("date_text", F.when(matched, RL.review_group(F.col("match"), 1)))
          .withColumn("customer_id", F.when(matched, RL.review_group(F.col("match"), 2)))
          .withColumn("review_date", RL.review_date(F.col("date_text")))
          .withColumn("rating", F.when(matched, RL.review_group(F.col("match"), 3).try_cast("int")))
          .withColumn("votes", F.when(matched, RL.review_group(F.col("match"), 4).try_cast("int")))
          .withColumn("helpful", F.when(matched, RL.review_group(F.col("match"), 5).try_cast("int"))))
    ints_ok = F.col("rating").isNotNull() & F.col("votes").isNotNull() & F.col("helpful").isNotNull()
    date_ok = F.col("review_date").isNotNull()
    df = df.withColumn("is_review", in_record & matched & ints_ok & date_ok)
    reason = (F.when((kind == "id") & strict_long(F.col("value")).isNull(), "bad_id")
              .when(~in_record & (kind.isin(FIELD_KINDS) | matched), "orphan_line")
              .when((kind == "salesrank") & int_overflow(F.col("value")), "int_overflow")
              .when(matched & ~ints_ok, "int_overflow")
              .when(matched & ~date_ok & in_record, "bad_date")
              .when(in_record & (kind == "other") & ~matched & line.rlike(RL.CUSTOMER_LABEL),
                    "no_match"))
    return df.withColumn("reason", reason).drop("match", "date_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """``key_lines`` followed by ``analyse_lines``."""
    return analyse_lines(key_lines(lines))


def split_records(keyed: DataFrame) -> DataFrame:
    """One row per record: its file, first and last line number and its stripped lines."""
    return (keyed.where(F.col("id_line_no").isNotNull())
            .groupBy("source_file", "id_line_no")
            .agg(F.max("line_no").alias("end_line_no"),
                 F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("l"))
            .select("source_file", "id_line_no", "end_line_no", F.col("l.line").alias("lines")))


def _ordered_items(kind: str, items: Column) -> Column:
    """Concatenate per-line arrays of one kind in line order."""
    entries = F.collect_list(F.when(F.col("kind") == kind,
                                    F.struct(F.col("line_no"), items.alias("items"))))
    return F.flatten(F.transform(F.array_sort(entries), lambda e: e["items"]))


def _last(kind: str, value: Column) -> Column:
    return F.max_by(value, F.when(F.col("kind") == kind, F.col("line_no")))


def parse_records(parsed: DataFrame) -> DataFrame:
    """One row per record with its fields; a repeated label keeps its last line.

    Output: ``source_file, id_line_no, product_id, id_text, asin, title,
    product_group, sales_rank, similar_asins, categories``; ``id_text`` is the
    stripped Id line.
    """
    value = F.col("value")
    tokens = F.slice(split_ws(F.col("line")), 3, _BIG)
    parts = F.filter(F.transform(F.split(F.col("line"), r"\|"), lambda p: strip(p)),
                     lambda p: p != "")
    return (parsed.where(F.col("id_line_no").isNotNull())
            .groupBy("source_file", "id_line_no")
            .agg(F.max(F.when(F.col("line_no") == F.col("id_line_no"), strict_long(value)))
                 .alias("product_id"),
                 F.max(F.when(F.col("line_no") == F.col("id_line_no"), F.col("line")))
                 .alias("id_text"),
                 _last("asin", value).alias("asin"),
                 _last("title", value).alias("title"),
                 _last("group", value).alias("product_group"),
                 _last("salesrank", strict_int(value)).alias("sales_rank"),
                 _ordered_items("similar", tokens).alias("similar_asins"),
                 _ordered_items("path", parts).alias("categories")))


def parse_similar(records: DataFrame) -> DataFrame:
    """Every (product, similar product) pair named in the dump, with its position."""
    return (records.select("source_file", "id_line_no", "asin",
                           F.posexplode("similar_asins").alias("p", "similar_asin"))
            .select("source_file", "id_line_no", (F.col("p") + 1).cast("int").alias("pos"),
                    "asin", "similar_asin"))


def parse_categories(records: DataFrame) -> DataFrame:
    """One row per record and distinct category name on its paths."""
    return records.select("source_file", "id_line_no", "asin",
                          F.explode(F.array_distinct("categories")).alias("category_name"))


def parse_reviews(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """The review lines, with the record's asin (NULL when the record has none) and
    the stripped ``line``."""
    reviews = parsed.where("is_review").select(
        "source_file", "line_no", "id_line_no", "customer_id", "review_date", "rating",
        "votes", "helpful", "line")
    return (reviews.join(records.select("source_file", "id_line_no", "asin"),
                         ["source_file", "id_line_no"])
            .select("source_file", "line_no", "id_line_no", "asin", "customer_id",
                    "review_date", "rating", "votes", "helpful", "line"))


def parse_rejects(parsed: DataFrame) -> DataFrame:
    """Dump lines that cannot be loaded, each with the first reason that applies."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "reason", F.col("line").alias("text")))


def category_edges(parsed: DataFrame) -> DataFrame:
    """Parent-child edges of the category tree carried by path lines inside records.

    Output: ``parent_name, child_name, path_count``, where a path line counts once for
    each distinct edge it contains.
    """
    parts = F.filter(F.transform(F.split(F.col("line"), r"\|"), lambda p: strip(p)),
                     lambda p: p != "")
    pairs = F.arrays_zip(F.slice(F.col("parts"), 1, _BIG), F.slice(F.col("parts"), 2, _BIG))
    return (parsed.where((F.col("kind") == "path") & F.col("in_record"))
            .select(parts.alias("parts"))
            .where(F.size("parts") >= 2)
            .select(F.explode(F.array_distinct(F.filter(pairs, lambda p: p["1"].isNotNull())))
                    .alias("e"))
            .groupBy(F.col("e")["0"].alias("parent_name"), F.col("e")["1"].alias("child_name"))
            .agg(F.count(F.lit(1)).alias("path_count")))


def parse_counts(parsed: DataFrame, approximate: bool = False) -> DataFrame:
    """Records, reviews, distinct reviewing customers and similar pairs, in one pass.

    With ``approximate`` the customer count is a HyperLogLog++ estimate (relative
    standard deviation 1%), which needs no shuffle of customer ids.
    """
    in_record = F.col("in_record")
    review_customer = F.when(F.col("is_review"), F.col("customer_id"))
    similar_tokens = F.when(in_record & (F.col("kind") == "similar"),
                            F.greatest(F.size(split_ws(F.col("line"))) - 2, F.lit(0)))
    counts = [F.count_if(in_record & (F.col("kind") == "id")).alias("record_count"),
              F.count_if(F.col("is_review")).alias("review_count")]
    if approximate:
        customers = F.approx_count_distinct(review_customer, 0.01).cast("double").alias(
            "customer_estimate")
    else:
        customers = F.count_distinct(review_customer).alias("customer_count")
    similar = F.coalesce(F.sum(similar_tokens), F.lit(0)).cast("bigint").alias("similar_count")
    out = parsed.agg(*counts, customers, similar)
    if approximate:
        return out.select("record_count", "review_count", "similar_count", "customer_estimate")
    return out.select("record_count", "review_count", "customer_count", "similar_count")


# -- reference SQL (DuckDB) stating what the dump jobs return --------------------------
# White space is spelled out as a character class: the Unicode white space characters
# and 0x1C to 0x1F. KEYED_LINES_SQL gives every stripped line its kind and record;
# the statements below add their own final SELECT to it.

_WS_SQL = (r"[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
           r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_NON_WS_SQL = "[^" + _WS_SQL[1:]

KEYED_LINES_SQL = r"""
WITH stripped AS (
  SELECT source_file, line_no, regexp_replace(text, '^{ws}+|{ws}+$', '', 'g') AS line
  FROM catalog_line),
kinds AS (
  SELECT *, CASE WHEN starts_with(line, 'Id:') THEN 'id'
                 WHEN starts_with(line, 'ASIN:') THEN 'asin'
                 WHEN starts_with(line, 'title:') THEN 'title'
                 WHEN starts_with(line, 'group:') THEN 'group'
                 WHEN starts_with(line, 'salesrank:') THEN 'salesrank'
                 WHEN starts_with(line, 'similar:') THEN 'similar'
                 WHEN starts_with(line, '|') THEN 'path' ELSE 'other' END AS kind
  FROM stripped),
keyed AS (
  SELECT *, max(CASE WHEN kind = 'id' THEN line_no END) OVER (
              PARTITION BY source_file ORDER BY line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS id_line_no,
         regexp_replace(split_part(line, CASE kind WHEN 'id' THEN 'Id:' WHEN 'asin' THEN 'ASIN:'
                          WHEN 'title' THEN 'title:' WHEN 'group' THEN 'group:'
                          WHEN 'salesrank' THEN 'salesrank:' WHEN 'similar' THEN 'similar:'
                          ELSE chr(0) END, 2), '^{ws}+|{ws}+$', '', 'g') AS value
  FROM kinds),
matched AS (
  SELECT *, regexp_extract(line,
    '(?i)([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}){ws}+(?:cutomer|customer):{ws}*({nonws}+){ws}+'
    || 'rating:{ws}*([0-9]+){ws}+votes:{ws}*([0-9]+){ws}+helpful:{ws}*([0-9]+)',
    ['d', 'c', 'r', 'v', 'h']) AS m
  FROM keyed WHERE kind = 'other'),
candidates AS (
  SELECT source_file, line_no, id_line_no, line, m.c AS customer_id,
         CASE WHEN CAST(split_part(m.d, '-', 1) AS INTEGER) >= 1 THEN
           try(make_date(CAST(split_part(m.d, '-', 1) AS INTEGER),
                         CAST(split_part(m.d, '-', 2) AS INTEGER),
                         CAST(split_part(m.d, '-', 3) AS INTEGER))) END AS review_date,
         try_cast(m.r AS INTEGER) AS rating, try_cast(m.v AS INTEGER) AS votes,
         try_cast(m.h AS INTEGER) AS helpful
  FROM matched WHERE m.d <> ''),
records AS (
  SELECT source_file, id_line_no,
         max(CASE WHEN kind = 'id' AND regexp_full_match(value, '[+-]?[0-9]+')
                  THEN try_cast(value AS BIGINT) END) AS product_id,
         max(CASE WHEN line_no = id_line_no THEN line END) AS id_text,
         arg_max_null(value, line_no) FILTER (WHERE kind = 'asin') AS asin,
         arg_max_null(value, line_no) FILTER (WHERE kind = 'title') AS title,
         arg_max_null(value, line_no) FILTER (WHERE kind = 'group') AS product_group,
         arg_max_null(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+')
                           THEN try_cast(value AS INTEGER) END, line_no)
           FILTER (WHERE kind = 'salesrank') AS sales_rank,
         coalesce(flatten(list(regexp_split_to_array(line, '{ws}+')[3:] ORDER BY line_no)
           FILTER (WHERE kind = 'similar')), []) AS similar_asins,
         coalesce(flatten(list(list_filter(list_transform(string_split(line, '|'),
             lambda x: regexp_replace(x, '^{ws}+|{ws}+$', '', 'g')), lambda x: x <> '') ORDER BY line_no)
           FILTER (WHERE kind = 'path')), []) AS categories
  FROM keyed WHERE id_line_no IS NOT NULL
  GROUP BY source_file, id_line_no),
reviews AS (
  SELECT c.source_file, c.line_no, r.asin, c.customer_id, c.review_date, c.rating,
         c.votes, c.helpful, c.line
  FROM candidates c JOIN records r USING (source_file, id_line_no)
  WHERE c.id_line_no IS NOT NULL AND c.review_date IS NOT NULL AND c.rating IS NOT NULL
    AND c.votes IS NOT NULL AND c.helpful IS NOT NULL)
""".format(ws=_WS_SQL, nonws=_NON_WS_SQL)

SPLIT_RECORDS_SQL = KEYED_LINES_SQL + """
SELECT source_file, id_line_no, max(line_no) AS end_line_no, list(line ORDER BY line_no) AS lines
FROM keyed WHERE id_line_no IS NOT NULL GROUP BY source_file, id_line_no
"""

PARSE_RECORDS_SQL = KEYED_LINES_SQL + """
SELECT source_file, id_line_no, product_id, asin, title, product_group, sales_rank,
       similar_asins, categories
FROM records
"""

PARSE_SIMILAR_SQL = KEYED_LINES_SQL + """
SELECT source_file, id_line_no, CAST(pos AS INTEGER) AS pos, asin, similar_asins[pos] AS similar_asin
FROM (SELECT *, unnest(range(1, len(similar_asins) + 1)) AS pos FROM records)
"""

PARSE_CATEGORIES_SQL = KEYED_LINES_SQL + """
SELECT DISTINCT source_file, id_line_no, asin, unnest(categories) AS category_name FROM records
"""

PARSE_REVIEWS_SQL = KEYED_LINES_SQL + """
SELECT source_file, line_no, asin, customer_id, review_date, rating, votes, helpful FROM reviews
"""

REJECTED_LINES_CTE = """
, flagged AS (
  SELECT k.source_file, k.line_no, k.line,
         CASE WHEN k.kind = 'id' AND (NOT regexp_full_match(k.value, '[+-]?[0-9]+')
                                      OR try_cast(k.value AS BIGINT) IS NULL) THEN 'bad_id'
              WHEN k.id_line_no IS NULL AND (k.kind <> 'other' OR c.line_no IS NOT NULL)
                THEN 'orphan_line'
              WHEN k.kind = 'salesrank' AND regexp_full_match(k.value, '[+-]?[0-9]+')
                   AND try_cast(k.value AS INTEGER) IS NULL THEN 'int_overflow'
              WHEN c.line_no IS NOT NULL AND (c.rating IS NULL OR c.votes IS NULL
                                              OR c.helpful IS NULL) THEN 'int_overflow'
              WHEN c.line_no IS NOT NULL AND c.review_date IS NULL THEN 'bad_date'
              WHEN k.kind = 'other' AND k.id_line_no IS NOT NULL AND c.line_no IS NULL
                   AND regexp_matches(k.line, '(?i)cu(?:s)?tomer:') THEN 'no_match'
         END AS reason
  FROM keyed k LEFT JOIN candidates c USING (source_file, line_no))
"""

PARSE_REJECTS_SQL = KEYED_LINES_SQL + REJECTED_LINES_CTE + """
SELECT source_file, line_no, reason, line AS text FROM flagged WHERE reason IS NOT NULL
"""

PARSE_COUNTS_SQL = KEYED_LINES_SQL + """
SELECT (SELECT count(*) FROM keyed WHERE kind = 'id') AS record_count,
       (SELECT count(*) FROM reviews) AS review_count,
       (SELECT count(DISTINCT customer_id) FROM reviews) AS customer_count,
       (SELECT CAST(coalesce(sum(len(similar_asins)), 0) AS BIGINT) FROM records) AS similar_count
"""

CATEGORY_HIERARCHY_SQL = KEYED_LINES_SQL + r"""
, paths AS (
  SELECT source_file, line_no,
         list_filter(list_transform(string_split(line, '|'),
                     lambda x: regexp_replace(x, '^{ws}+|{ws}+$', '', 'g')), lambda x: x <> '') AS parts
  FROM keyed WHERE kind = 'path' AND id_line_no IS NOT NULL),
edges AS (
  SELECT DISTINCT source_file, line_no, parts[i] AS parent_name, parts[i + 1] AS child_name
  FROM (SELECT *, unnest(range(1, len(parts))) AS i FROM paths))
SELECT parent_name, child_name, count(*) AS path_count FROM edges GROUP BY parent_name, child_name
""".replace("{ws}", _WS_SQL)
