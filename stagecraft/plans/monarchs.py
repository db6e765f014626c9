"""Three-level era / house / monarch JSON documents: quarantine of bad
documents, the flattened twenty-column table with global and per-house
numbers, a generic leaf flatten and a per-house reign summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.functions.dates import parse_date
from stagecraft.operators.nested import STRICT_JSON, as_array, flatten_leaf_text, is_json, structure_profile
from stagecraft.operators.numbering import global_row_number
from stagecraft.session import new_work_path
from stagecraft.sources.tables import read_table, save_table

MONARCH_COLUMNS = ["id", "inter_house_id", "era", "house", "name", "nickname_1", "nickname_2", "nickname_3",
                   "birth", "place_of_birth", "start_of_reign", "queen_or_queen_consort_1",
                   "queen_or_queen_consort_2", "queen_or_queen_consort_3", "end_of_reign", "duration",
                   "death", "age_at_the_time_of_death_years", "place_of_death", "burial_place"]

#: The members that the table reads; all others are skipped. Values may be of any kind.
MONARCH_KEYS = ["Name", "Nickname", "Birth", "Place of Birth", "Start of Reign", "Consort/Queen Consort",
                "End of Reign", "Duration", "Death", "Age at Time of Death", "Place of Death", "Burial Place"]
#: Each level with the arrays below it left as text, so that one odd element spoils no other.
LEVELS = ["Era variant, Houses array<string>", "House variant, Monarchs array<string>",
          ", ".join(f"`{key}` variant" for key in MONARCH_KEYS)]


def read_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "royal_docs")


def parsed(docs: DataFrame) -> DataFrame:
    """Documents with ``reason`` = 'invalid_json', 'not_array' or NULL for a
    usable document."""
    return docs.withColumn("reason", F.when(~is_json(F.col("body")), F.lit("invalid_json"))
                           .when(~F.col("body").rlike(r"^[ \t\r\n]*\["), F.lit("not_array")))


def bad_docs(docs: DataFrame) -> DataFrame:
    return parsed(docs).where(F.col("reason").isNotNull()).select("doc_id", "file_name", "reason")


def _members(element: str, level: int) -> Column:
    """The members of an array's element; NULL if it is no object."""
    return F.from_json(F.when(F.col(element).startswith("{"), F.col(element)), LEVELS[level], STRICT_JSON)


def monarch_rows(docs: DataFrame) -> DataFrame:
    """One row per monarch with its era, house and positions. Of a repeated
    key the last value counts. Arrays are taken apart level by level: an element
    that is no object has no members, and none of its neighbours is lost. (A string
    that holds an object's text is read as that object.)"""
    good = parsed(docs).where(F.col("reason").isNull())
    eras = good.select("doc_id", F.posexplode(F.from_json("body", "array<string>", STRICT_JSON)).alias("era_pos", "_era"))
    eras = eras.withColumn("e", _members("_era", 0))
    houses = eras.select("doc_id", "era_pos", "e.Era", F.posexplode("e.Houses").alias("house_pos", "_house"))
    houses = houses.withColumn("h", _members("_house", 1))
    mon = houses.select("doc_id", "era_pos", "house_pos", "Era", "h.House",
                        F.posexplode("h.Monarchs").alias("mon_pos", "_monarch")).withColumn("m", _members("_monarch", 2))

    def text(value: Column, path: str = "$") -> Column:
        return F.try_variant_get(value, path, "string")

    m = F.col("m")
    nick, consort = ([text(m[key], f"$[{i}]") for i in range(3)] for key in ("Nickname", "Consort/Queen Consort"))
    consort[0] = F.when(as_array(m["Consort/Queen Consort"]).isNotNull(), consort[0]).otherwise(
        text(m["Consort/Queen Consort"]))
    age = F.trim(F.replace(F.lower(text(m["Age at Time of Death"])), F.lit("years"), F.lit("")))
    return mon.select(
        "doc_id", "era_pos", "house_pos", "mon_pos",
        text(F.col("Era")).alias("era"), text(F.col("House")).alias("house"), text(m["Name"]).alias("name"),
        *[c.alias(f"nickname_{i + 1}") for i, c in enumerate(nick)],
        parse_date(text(m["Birth"])).alias("birth"),
        text(m["Place of Birth"]).alias("place_of_birth"),
        parse_date(text(m["Start of Reign"])).alias("start_of_reign"),
        *[c.alias(f"queen_or_queen_consort_{i + 1}") for i, c in enumerate(consort)],
        parse_date(text(m["End of Reign"])).alias("end_of_reign"),
        text(m["Duration"]).alias("duration"),
        parse_date(text(m["Death"])).alias("death"),
        age.try_cast("bigint").alias("age_at_the_time_of_death_years"),
        text(m["Place of Death"]).alias("place_of_death"),
        text(m["Burial Place"]).alias("burial_place"))


def monarch_table(spark: SparkSession, docs: DataFrame, out_path: str | None = None) -> DataFrame:
    """The typed table with ``id`` (by birth, NULLs last, then document and
    positions) and ``inter_house_id`` (within each house value, by document
    and positions); quarantines bad documents and writes both, ordered."""
    base = out_path or new_work_path(spark, "monarchs")
    bad_docs(docs).write.mode("errorifexists").parquet(f"{base}/quarantine")
    rows = monarch_rows(docs)
    pos = [F.col("doc_id"), F.col("era_pos"), F.col("house_pos"), F.col("mon_pos")]
    numbered = global_row_number(rows, [F.col("birth").asc_nulls_last(), *pos], "id")
    # within-house numbers: a global numbering by (house, position) minus the
    # start of each house - no window holds a whole house in one task
    by_house = global_row_number(numbered, [F.col("house").asc_nulls_first(), *pos], "_g")
    starts = by_house.groupBy("house").agg(F.min("_g").alias("_start"))
    result = (by_house.join(starts, by_house["house"].eqNullSafe(starts["house"]))
              .drop(starts["house"])
              .withColumn("inter_house_id", F.col("_g") - F.col("_start") + 1)
              .select(*MONARCH_COLUMNS))
    return save_table(result.orderBy("id"), f"{base}/monarchs")


def leaves(docs: DataFrame) -> DataFrame:
    """Every leaf of every valid document with its path; numbers keep their
    document text."""
    good = parsed(docs).where(F.col("reason").isNull()).select("doc_id", "body")
    return flatten_leaf_text(good, "doc_id", "body").select("doc_id", "path", "depth", "kind", "value")


def structure(docs: DataFrame) -> DataFrame:
    """Paths and kinds of value over all documents that are valid JSON."""
    return structure_profile(docs.where(is_json(F.col("body"))), "body")


def house_summary(monarchs: DataFrame) -> DataFrame:
    """Per (era, house): monarchs, first reign start, last reign end, mean
    age at death."""
    return monarchs.groupBy("era", "house").agg(
        F.count(F.lit(1)).alias("monarchs"), F.min("start_of_reign").alias("first_reign_start"),
        F.max("end_of_reign").alias("last_reign_end"),
        F.avg("age_at_the_time_of_death_years").cast("double").alias("avg_age"))


# Result SQL (DuckDB dialect) for the quarantine.
BAD_DOCS_SQL = """
SELECT doc_id, file_name, CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'not_array' END AS reason
FROM royal_docs WHERE NOT json_valid(body) OR json_type(body) <> 'ARRAY'
"""

# Dates as the table reads them: ISO or month/day/year, otherwise NULL.
_DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
             "WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
             "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")
HOUSE_SUMMARY_SQL = f"""
WITH d AS (SELECT doc_id, body FROM royal_docs WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT unnest(json_extract(body, '$[*]')) AS era FROM d),
h AS (SELECT json_extract_string(era, '$.Era') AS era_name,
             unnest(json_extract(era, '$.Houses[*]')) AS house FROM e),
m AS (SELECT era_name, json_extract_string(house, '$.House') AS house_name,
             unnest(json_extract(house, '$.Monarchs[*]')) AS mon FROM h),
v AS (SELECT era_name, house_name,
             json_extract_string(mon, '$."Start of Reign"') AS s, json_extract_string(mon, '$."End of Reign"') AS e,
             TRY_CAST(trim(replace(lower(json_extract_string(mon, '$."Age at Time of Death"')), 'years', ''))
                      AS BIGINT) AS age
      FROM m)
SELECT era_name AS era, house_name AS house, count(*) AS monarchs,
       min({_DATE_SQL.format(c='s')}) AS first_reign_start, max({_DATE_SQL.format(c='e')}) AS last_reign_end,
       CAST(avg(age) AS DOUBLE) AS avg_age
FROM v GROUP BY era_name, house_name
"""

_START = """json_extract_string(mon, '$."Start of Reign"')"""
_END = """json_extract_string(mon, '$."End of Reign"')"""
MONARCH_TABLE_SQL = f"""
WITH d AS (SELECT doc_id, body FROM royal_docs WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT doc_id, i AS era_pos, json_extract(body, '$[' || i || ']') AS era
      FROM d, range(CAST(json_array_length(body) AS BIGINT)) t(i)),
h AS (SELECT doc_id, era_pos, era, i AS house_pos, json_extract(era, '$.Houses[' || i || ']') AS house
      FROM e, range(CAST(coalesce(json_array_length(era, '$.Houses'), 0) AS BIGINT)) t(i)),
m AS (SELECT doc_id, era_pos, house_pos, era, house, i AS mon_pos,
             json_extract(house, '$.Monarchs[' || i || ']') AS mon
      FROM h, range(CAST(coalesce(json_array_length(house, '$.Monarchs'), 0) AS BIGINT)) t(i)),
v AS (
  SELECT doc_id, era_pos, house_pos, mon_pos,
         json_extract_string(era, '$.Era') AS era, json_extract_string(house, '$.House') AS house,
         json_extract_string(mon, '$.Name') AS name,
         json_extract_string(mon, '$.Nickname[0]') AS nickname_1,
         json_extract_string(mon, '$.Nickname[1]') AS nickname_2,
         json_extract_string(mon, '$.Nickname[2]') AS nickname_3,
         {_DATE_SQL.format(c="json_extract_string(mon, '$.Birth')")} AS birth,
         json_extract_string(mon, '$."Place of Birth"') AS place_of_birth,
         {_DATE_SQL.format(c=_START)} AS start_of_reign,
         CASE WHEN json_type(mon, '$."Consort/Queen Consort"') = 'ARRAY'
              THEN json_extract_string(mon, '$."Consort/Queen Consort"[0]')
              ELSE json_extract_string(mon, '$."Consort/Queen Consort"') END AS queen_or_queen_consort_1,
         json_extract_string(mon, '$."Consort/Queen Consort"[1]') AS queen_or_queen_consort_2,
         json_extract_string(mon, '$."Consort/Queen Consort"[2]') AS queen_or_queen_consort_3,
         {_DATE_SQL.format(c=_END)} AS end_of_reign,
         json_extract_string(mon, '$.Duration') AS duration,
         {_DATE_SQL.format(c="json_extract_string(mon, '$.Death')")} AS death,
         TRY_CAST(trim(replace(lower(json_extract_string(mon, '$."Age at Time of Death"')), 'years', ''))
                  AS BIGINT) AS age_at_the_time_of_death_years,
         json_extract_string(mon, '$."Place of Death"') AS place_of_death,
         json_extract_string(mon, '$."Burial Place"') AS burial_place
  FROM m)
SELECT row_number() OVER (ORDER BY birth NULLS LAST, doc_id, era_pos, house_pos, mon_pos) AS id,
       row_number() OVER (PARTITION BY house ORDER BY doc_id, era_pos, house_pos, mon_pos) AS inter_house_id,
       era, house, name, nickname_1, nickname_2, nickname_3, birth, place_of_birth, start_of_reign,
       queen_or_queen_consort_1, queen_or_queen_consort_2, queen_or_queen_consort_3, end_of_reign, duration,
       death, age_at_the_time_of_death_years, place_of_death, burial_place
FROM v
"""
