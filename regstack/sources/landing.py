"""Raw landing files in three text layouts, parsed with Spark expressions.

``landing_files`` holds one row per fetched file (``path``, ``content``
bytes).  Lines come from ``posexplode`` of the decoded text; tokens are runs
of characters other than blanks, tabs and line breaks; a number is decimal
text (optional sign, digits with an optional point, optional exponent).
Every step is a built-in expression, so parsing stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstack.sources.tables import TRACT_FEATURES, TRACT_TARGET

RECORD_COLUMNS = [*TRACT_FEATURES, TRACT_TARGET]
# Token, blank-line and number patterns shared by every layout.
TOKEN = r"[^ \t\n\r\f\x0B]+"
BLANK = r"^[ \t]*$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_of(content: Column) -> Column:
    """UTF-8 text of the bytes with a leading byte-order mark removed."""
    return F.regexp_replace(F.decode(content, "UTF-8"), "^\\x{FEFF}", "")


def split_lines(text: Column) -> Column:
    """Lines at LF with a trailing CR dropped; a final LF ends the last line."""
    body = F.regexp_replace(text, "\n\\z", "")
    lines = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))
    return F.transform(lines, lambda l: F.regexp_replace(l, "\r\\z", ""))


def file_lines(files: DataFrame, suffix: str | None = None) -> DataFrame:
    """One row per line: path, line_no (1-based), line."""
    if suffix is not None:
        files = files.where(F.col("path").endswith(suffix))
    t = files.select("path", split_lines(text_of(F.col("content"))).alias("lines"))
    return t.select("path", F.posexplode("lines").alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def tokens(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(TOKEN), 0)


def number(tok: Column) -> Column:
    """Decimal text to double; anything else (NA, NaN, words) is null."""
    t = F.trim(tok)
    return F.when(t.rlike(NUMBER), t.cast("double"))


def read_whitespace(files: DataFrame, width: int = 14) -> DataFrame:
    """Headerless whitespace-separated ``.data`` lines as numbered values."""
    lines = file_lines(files, ".data").where(~F.col("line").rlike(BLANK))
    tok = lines.select("path", "line_no", tokens(F.col("line")).alias("tok"))
    vals = F.transform(F.sequence(F.lit(1), F.lit(width)),
                       lambda i: number(F.try_element_at("tok", i)))
    out = tok.select("path", "line_no", F.size("tok").alias("n_tokens"), vals.alias("values"))
    ok = (F.col("n_tokens") == width) & F.forall("values", lambda v: v.isNotNull())
    return out.select("path", "line_no", "n_tokens", "values", ok.alias("ok"))


READ_WHITESPACE_SQL = r"""
WITH f AS (
  SELECT path, regexp_replace(decode(content), '^\x{FEFF}', '') AS t
  FROM landing_files WHERE path LIKE '%.data'
), l AS (
  SELECT path, generate_subscripts(ls, 1) AS line_no, unnest(ls) AS line FROM (
    SELECT path, CASE WHEN t = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, '\n\z', ''), chr(10)) END AS ls FROM f)
), k AS (
  SELECT path, line_no, regexp_extract_all(regexp_replace(line, '\r\z', ''), '[^ \t\n\r\f\x0B]+') AS tok
  FROM l WHERE NOT regexp_matches(regexp_replace(line, '\r\z', ''), '^[ \t]*$')
), v AS (
  SELECT path, line_no, CAST(len(tok) AS INTEGER) AS n_tokens,
    list_transform(range(1, 15), lambda i: CASE WHEN regexp_matches(trim(tok[i]),
        '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(tok[i]) AS DOUBLE) END) AS vals
  FROM k
)
SELECT path, line_no, n_tokens, vals AS "values",
       n_tokens = 14 AND list_bool_and(list_transform(vals, lambda x: x IS NOT NULL)) AS ok
FROM v
"""


def _header(lines_col: Column) -> Column:
    return F.transform(F.split(F.try_element_at(lines_col, F.lit(1)), ","), lambda h: F.lower(F.trim(h)))


def read_delimited(files: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Comma files with a header: typed columns chosen by header name."""
    t = files.where(F.col("path").endswith(".csv")).select(
        "path", split_lines(text_of(F.col("content"))).alias("lines"))
    t = t.where(F.size("lines") > 0).select("path", "lines", _header(F.col("lines")).alias("hdr"))
    rows = t.select("path", "hdr", F.posexplode("lines").alias("pos", "line")).where(
        (F.col("pos") > 0) & (F.length("line") > 0))
    rows = rows.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "hdr",
                       F.split("line", ",").alias("f"))
    vals = []
    for c in columns:
        idx = F.array_position("hdr", c)
        vals.append(F.when(idx > 0, number(F.try_element_at("f", idx.cast("int")))).alias(c))
    out = rows.select("path", "line_no", *vals, (F.size("f") != F.size("hdr")).alias("_w"))
    bad = F.col("_w")
    for c in columns:
        bad = bad | F.col(c).isNull()
    return out.select("path", "line_no", *columns, bad.alias("bad"))


READ_DELIMITED_SQL = r"""
WITH f AS (
  SELECT path, CASE WHEN t = '' THEN []::VARCHAR[]
               ELSE list_transform(string_split(regexp_replace(t, '\n\z', ''), chr(10)),
                                   lambda x: regexp_replace(x, '\r\z', '')) END AS ls
  FROM (SELECT path, regexp_replace(decode(content), '^\x{FEFF}', '') AS t
        FROM landing_files WHERE path LIKE '%.csv')
), h AS (
  SELECT path, ls, list_transform(string_split(ls[1], ','), lambda x: lower(trim(x))) AS hdr
  FROM f WHERE len(ls) > 0
), r AS (
  SELECT path, hdr, generate_subscripts(ls, 1) AS line_no, unnest(ls) AS line FROM h
), s AS (
  SELECT path, line_no, hdr, string_split(line, ',') AS fl FROM r WHERE line_no > 1 AND length(line) > 0
), v AS (
  SELECT path, line_no, len(fl) <> len(hdr) AS w,
    list_transform(['crim','zn','indus','chas','nox','rm','age','dis','rad','tax','ptratio','b','lstat','medv'],
      lambda c: CASE WHEN list_position(hdr, c) IS NOT NULL AND regexp_matches(trim(fl[list_position(hdr, c)]),
                '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(trim(fl[list_position(hdr, c)]) AS DOUBLE) END) AS x
  FROM s
)
SELECT path, line_no, x[1] AS crim, x[2] AS zn, x[3] AS indus, x[4] AS chas, x[5] AS nox, x[6] AS rm,
       x[7] AS age, x[8] AS dis, x[9] AS rad, x[10] AS tax, x[11] AS ptratio, x[12] AS b,
       x[13] AS lstat, x[14] AS medv,
       w OR NOT list_bool_and(list_transform(x, lambda y: y IS NOT NULL)) AS bad
FROM v
"""


def normalize_csv(files: DataFrame) -> DataFrame:
    """Header-comma files become headerless space-separated lines.

    Files whose first line has no comma pass through unchanged.  A line with
    an empty field (adjacent commas, or a comma at either end) is rejected.
    """
    t = files.select("path", split_lines(F.decode("content", "UTF-8")).alias("lines"))
    t = t.select("path", "lines", F.coalesce(F.try_element_at("lines", F.lit(1)).contains(","), F.lit(False))
                 .alias("is_csv"))
    rows = t.select("path", "is_csv", F.posexplode("lines").alias("pos", "line"))
    rows = rows.where(~(F.col("is_csv") & (F.col("pos") == 0)))
    empty_field = F.col("line").rlike(",,|^,|,$")
    rejected = F.col("is_csv") & empty_field
    line = F.when(rejected, F.lit(None).cast("string")).when(
        F.col("is_csv"), F.regexp_replace("line", ",", " ")).otherwise(F.col("line"))
    return rows.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), line.alias("line"),
                       rejected.alias("rejected"))


NORMALIZE_CSV_SQL = r"""
WITH f AS (
  SELECT path, CASE WHEN t = '' THEN []::VARCHAR[]
               ELSE list_transform(string_split(regexp_replace(t, '\n\z', ''), chr(10)),
                                   lambda x: regexp_replace(x, '\r\z', '')) END AS ls
  FROM (SELECT path, decode(content) AS t FROM landing_files)
), r AS (
  SELECT path, coalesce(contains(ls[1], ','), false) AS is_csv,
         generate_subscripts(ls, 1) AS line_no, unnest(ls) AS line FROM f
)
SELECT path, line_no,
       CASE WHEN is_csv AND regexp_matches(line, ',,|^,|,$') THEN NULL
            WHEN is_csv THEN replace(line, ',', ' ') ELSE line END AS line,
       is_csv AND regexp_matches(line, ',,|^,|,$') AS rejected
FROM r WHERE NOT (is_csv AND line_no = 1)
"""


def reassemble_records(files: DataFrame) -> DataFrame:
    """Two-line records after a prose preamble, rebuilt into one row each."""
    lines = file_lines(files, ".txt").select(
        "path", "line_no", tokens(F.col("line")).alias("tok"))
    first_num = number(F.try_element_at("tok", F.lit(1))).isNotNull() & (F.size("tok") > 0)
    lines = lines.withColumn("_num", first_num)
    starts = lines.where((F.size("tok") >= 2) & F.col("_num")).groupBy("path").agg(
        F.min("line_no").alias("_start"))
    data = lines.join(starts, "path").where((F.col("line_no") >= F.col("_start")) & F.col("_num"))
    w = Window.partitionBy("path").orderBy("line_no")
    data = data.withColumn("_k", F.row_number().over(w))
    data = data.withColumn("record_no", F.floor((F.col("_k") + 1) / 2).cast("bigint"))
    pairs = data.groupBy("path", "record_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("line_no"),
        F.min(F.when(F.col("_k") % 2 == 1, F.col("tok"))).alias("_a"),
        F.min(F.when(F.col("_k") % 2 == 0, F.col("tok"))).alias("_b"))
    pairs = pairs.where(F.col("_n") == 2)
    vals = F.transform(F.concat("_a", "_b"), lambda t: number(t))
    out = pairs.select("path", "record_no", "line_no", vals.alias("values"))
    ok = (F.size("values") == 14) & F.forall("values", lambda v: v.isNotNull())
    return out.select("path", "record_no", "line_no", "values", ok.alias("ok"))


REASSEMBLE_RECORDS_SQL = r"""
WITH f AS (
  SELECT path, CASE WHEN t = '' THEN []::VARCHAR[]
               ELSE list_transform(string_split(regexp_replace(t, '\n\z', ''), chr(10)),
                                   lambda x: regexp_replace(x, '\r\z', '')) END AS ls
  FROM (SELECT path, regexp_replace(decode(content), '^\x{FEFF}', '') AS t
        FROM landing_files WHERE path LIKE '%.txt')
), l AS (
  SELECT path, generate_subscripts(ls, 1) AS line_no,
         regexp_extract_all(unnest(ls), '[^ \t\n\r\f\x0B]+') AS tok FROM f
), n AS (
  SELECT *, len(tok) > 0 AND regexp_matches(trim(tok[1]),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS num FROM l
), s AS (
  SELECT path, min(line_no) AS st FROM n WHERE len(tok) >= 2 AND num GROUP BY path
), d AS (
  SELECT n.path, n.line_no, n.tok, row_number() OVER (PARTITION BY n.path ORDER BY n.line_no) AS k
  FROM n JOIN s ON n.path = s.path WHERE n.line_no >= s.st AND n.num
), p AS (
  SELECT path, CAST(floor((k + 1) / 2) AS BIGINT) AS record_no, count(*) AS c, min(line_no) AS line_no,
         flatten(list(tok ORDER BY k)) AS toks
  FROM d GROUP BY path, CAST(floor((k + 1) / 2) AS BIGINT)
), v AS (
  SELECT path, record_no, line_no,
         list_transform(toks, lambda t: CASE WHEN regexp_matches(trim(t),
             '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(t) AS DOUBLE) END) AS vals
  FROM p WHERE c = 2
)
SELECT path, record_no, line_no, vals AS "values",
       len(vals) = 14 AND list_bool_and(list_transform(vals, lambda x: x IS NOT NULL)) AS ok
FROM v
"""


def ingest_records(files: DataFrame) -> DataFrame:
    """All three layouts as one typed table with status 'ok' or 'bad'."""
    ws = read_whitespace(files, len(RECORD_COLUMNS)).select(
        "path", "line_no", "values", "ok")
    tx = reassemble_records(files).select("path", "line_no", "values", "ok")
    cs = read_delimited(files).select(
        "path", "line_no", F.array(*RECORD_COLUMNS).alias("values"), (~F.col("bad")).alias("ok"))
    allr = ws.unionByName(tx).unionByName(cs)
    cols = [F.when(F.col("ok"), F.col("values")[i]).alias(c) for i, c in enumerate(RECORD_COLUMNS)]
    return allr.select("path", "line_no", *cols,
                       F.when(F.col("ok"), "ok").otherwise("bad").alias("status"))


def file_manifest(files: DataFrame) -> DataFrame:
    """MD5 and size per file, totals per landing day, copies per content."""
    base = files.select("path", F.md5("content").alias("md5"),
                        F.length("content").cast("bigint").alias("size_bytes"),
                        F.regexp_extract("path", "^landing/([^/]*)/", 1).alias("day"))
    days = base.groupBy("day").agg(F.count(F.lit(1)).alias("day_files"),
                                   F.sum("size_bytes").alias("day_bytes"))
    copies = base.groupBy("md5").agg(F.count(F.lit(1)).alias("copies"))
    return base.join(days, "day").join(copies, "md5").select(
        "path", "md5", "size_bytes", "day", "day_files", "day_bytes", "copies")


FILE_MANIFEST_SQL = r"""
WITH b AS (
  SELECT path, md5(content) AS md5, octet_length(content) AS size_bytes,
         regexp_extract(path, '^landing/([^/]*)/', 1) AS day FROM landing_files
)
SELECT path, md5, size_bytes, day, count(*) OVER (PARTITION BY day) AS day_files,
       sum(size_bytes) OVER (PARTITION BY day) AS day_bytes, count(*) OVER (PARTITION BY md5) AS copies
FROM b
"""


def multipart_checksums(files: DataFrame, part_bytes: int = 4096) -> DataFrame:
    """Checksum of each file as an object store forms it for an upload in parts.

    The digests of the parts, in file order, are hashed once more and followed
    by the number of parts.  An empty file has one empty part.
    """
    if part_bytes < 1:
        raise ValueError(f"part_bytes must be 1 or more, got {part_bytes}")
    size = F.length("content").cast("bigint")
    n_parts = F.greatest(F.ceil(size / F.lit(part_bytes)), F.lit(1)).cast("int")
    digests = F.transform(F.sequence(F.lit(0), n_parts - 1), lambda i: F.md5(
        F.substring("content", (i.cast("bigint") * part_bytes + 1).cast("int"), F.lit(min(part_bytes, 2**31 - 1)))))
    return files.select("path", size.alias("size_bytes"), n_parts.cast("bigint").alias("n_parts"), F.concat(
        F.md5(F.unhex(F.array_join(digests, ""))), F.lit("-"), n_parts.cast("string")).alias("checksum"))
