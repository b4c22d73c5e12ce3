"""Restaurant-document jobs: street counts, grade-A filters, closest pairs per zipcode,
flattened inspections, per-document array summaries and data checks.

Documents are read with a declared nested schema.  Work on a document's inspection
array (sorting, differences, filters, sums) is done with higher-order array functions
inside the row, so it never shuffles; only the per-street and per-cuisine aggregates
do, and those combine partially before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import epoch_day
from ..operators import relational as rel
from ..operators.geometry import closest_point_pairs
from ..sources.sinks import replace_table
from ..sources.tables import RESTAURANT_SCHEMA, load


def read_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "restaurants", RESTAURANT_SCHEMA)


def _has_grade_a() -> F.Column:
    return F.coalesce(F.exists("grades", lambda g: g["grade"] == "A"), F.lit(False))


def street_restaurant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of restaurants on each street, streets compared as stored."""
    docs = read_restaurants(spark, data_dir)
    return docs.groupBy(F.col("address.street").alias("street")).agg(F.count(F.lit(1)).alias("restaurants"))


STREET_RESTAURANT_COUNTS_SQL = """
SELECT address.street AS street, count(*) AS restaurants FROM restaurants GROUP BY 1
"""


def street_counts_grade_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants per street, counting only those graded A at least once."""
    docs = read_restaurants(spark, data_dir).filter(_has_grade_a())
    return docs.groupBy(F.col("address.street").alias("street")).agg(F.count(F.lit(1)).alias("restaurants"))


STREET_COUNTS_GRADE_A_SQL = """
SELECT address.street AS street, count(*) AS restaurants FROM restaurants
WHERE coalesce(list_bool_or(list_transform(grades, lambda g: g.grade = 'A')), false) GROUP BY 1
"""


def street_counts_grade_a_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade-A street counts stored as a named result table, then read back ranked by count."""
    stored = replace_table(street_counts_grade_a(spark, data_dir), "street_counts_grade_a")
    order = [F.col("restaurants").desc(), F.col("street").asc_nulls_last()]
    ranked = rel.global_positions(stored, order, "position")
    return ranked.select(F.col("position").cast("int"), "street", "restaurants").orderBy("position")


STREET_COUNTS_GRADE_A_RANKED_SQL = """
WITH c AS (""" + STREET_COUNTS_GRADE_A_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY restaurants DESC, street ASC NULLS LAST) AS INTEGER) AS position,
       street, restaurants FROM c
"""


def top_street_grade_a_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The street with most grade-A restaurants, its count and the sorted names of those restaurants."""
    docs = (read_restaurants(spark, data_dir).filter(_has_grade_a())
            .select(F.col("address.street").alias("street"), "name"))
    top = (docs.groupBy("street").agg(F.count(F.lit(1)).alias("restaurants"))
           .orderBy(F.col("restaurants").desc(), F.col("street").asc_nulls_last()).limit(1))
    t = top.select(F.col("street").alias("top_street"), "restaurants")
    picked = docs.join(F.broadcast(t), docs["street"].eqNullSafe(t["top_street"]))
    return picked.groupBy(F.col("top_street").alias("street"), "restaurants").agg(F.sort_array(F.collect_list("name")).alias("names"))


TOP_STREET_GRADE_A_NAMES_SQL = """
WITH q AS (SELECT address.street AS street, name FROM restaurants
           WHERE coalesce(list_bool_or(list_transform(grades, lambda g: g.grade = 'A')), false)),
t AS (SELECT street, count(*) AS restaurants FROM q GROUP BY 1 ORDER BY restaurants DESC, street ASC NULLS LAST LIMIT 1)
SELECT t.street, t.restaurants, list_sort(list(q.name)) AS names
FROM t JOIN q ON q.street IS NOT DISTINCT FROM t.street GROUP BY t.street, t.restaurants
"""


def bronx_closest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Bronx zipcode, every closest pair of restaurants at non-zero distance.

    Qualifying documents are in the Bronx with some inspection score above 11.
    Identical points are collapsed before the grid search, so a building shared by
    many restaurants costs one point; the matching documents are joined back at the end.
    """
    docs = (read_restaurants(spark, data_dir)
            .filter((F.col("borough") == "Bronx") & F.coalesce(F.exists("grades", lambda g: g["score"] > 11), F.lit(False)))
            .select("restaurant_id", "name", F.coalesce(F.col("address.zipcode"), F.lit("\u0000null")).alias("zkey"),
                    F.col("address.zipcode").alias("zipcode"), F.col("address.coord").alias("coord")))
    sizes = docs.groupBy("zkey").agg(F.count(F.lit(1)).alias("restaurants"))
    located = (docs.filter(F.col("coord").isNotNull() & (F.size("coord") >= 2))
               .select("zkey", "restaurant_id", "name", F.get(F.col("coord"), 0).alias("x"), F.get(F.col("coord"), 1).alias("y")))
    points = located.select("zkey", "x", "y").distinct()
    best = closest_point_pairs(points, "zkey")
    a = located.select("zkey", F.col("x").alias("x1"), F.col("y").alias("y1"),
                       F.col("restaurant_id").alias("ida"), F.col("name").alias("namea"))
    b = located.select("zkey", F.col("x").alias("x2"), F.col("y").alias("y2"),
                       F.col("restaurant_id").alias("idb"), F.col("name").alias("nameb"))
    docs_pairs = best.join(a, ["zkey", "x1", "y1"]).join(b, ["zkey", "x2", "y2"])
    first = F.col("ida") < F.col("idb")
    out = docs_pairs.select(
        "zkey",
        F.when(first, F.col("ida")).otherwise(F.col("idb")).alias("id_1"),
        F.when(first, F.col("namea")).otherwise(F.col("nameb")).alias("name_1"),
        F.when(first, F.col("idb")).otherwise(F.col("ida")).alias("id_2"),
        F.when(first, F.col("nameb")).otherwise(F.col("namea")).alias("name_2"),
        "distance")
    zips = docs.select("zkey", "zipcode").distinct()
    return (out.join(sizes, "zkey").join(zips, "zkey")
            .select("zipcode", "restaurants", "id_1", "name_1", "id_2", "name_2", "distance"))


BRONX_CLOSEST_PAIRS_SQL = """
WITH q AS (
  SELECT restaurant_id AS id, name, address.zipcode AS zipcode, address.coord AS coord FROM restaurants
  WHERE borough = 'Bronx' AND coalesce(list_bool_or(list_transform(grades, lambda g: g.score > 11)), false)),
sizes AS (SELECT zipcode, count(*) AS restaurants FROM q GROUP BY zipcode),
p AS (SELECT id, name, zipcode, coord[1] AS x, coord[2] AS y FROM q WHERE coord IS NOT NULL AND len(coord) >= 2),
pairs AS (
  SELECT a.zipcode, a.id AS id_1, a.name AS name_1, b.id AS id_2, b.name AS name_2,
         sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS distance
  FROM p a JOIN p b ON a.zipcode IS NOT DISTINCT FROM b.zipcode AND a.id < b.id
  WHERE sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) > 0),
m AS (SELECT zipcode, min(distance) AS d FROM pairs GROUP BY zipcode)
SELECT pairs.zipcode, sizes.restaurants, id_1, name_1, id_2, name_2, distance
FROM pairs JOIN m ON pairs.zipcode IS NOT DISTINCT FROM m.zipcode AND pairs.distance = m.d
JOIN sizes ON sizes.zipcode IS NOT DISTINCT FROM pairs.zipcode
"""


def _date_sorted_grades() -> F.Column:
    """Grades in date order, equal dates in reversed stored order, with their stored position."""
    indexed = F.transform(F.coalesce(F.col("grades"), F.array()),
                          lambda g, i: F.struct(g["date"].alias("date"), (-i).alias("neg_pos"),
                                                g["grade"].alias("grade"), g["score"].alias("score")))
    return F.array_sort(indexed)


def restaurant_inspections_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per inspection with restaurant fields, inspection order and the change in score.

    Ordering and differencing happen inside each document's array, so the job is a
    single map stage with no shuffle.
    """
    docs = read_restaurants(spark, data_dir).withColumn("_s", _date_sorted_grades())
    diffs = F.transform("_s", lambda g, i: F.struct(
        (i + 1).alias("inspection_no"), g["date"].alias("inspected_at"), g["grade"].alias("grade"),
        g["score"].alias("score"),
        F.when(i > 0, g["score"] - F.get(F.col("_s"), i - 1)["score"]).alias("score_change")))
    flat = docs.select("restaurant_id", "borough", F.col("address.street").alias("street"),
                       F.col("address.zipcode").alias("zipcode"),
                       F.get(F.col("address.coord"), 0).alias("longitude"), F.get(F.col("address.coord"), 1).alias("latitude"),
                       F.explode(diffs).alias("i"))
    return flat.select("restaurant_id", F.col("i.inspection_no").cast("int").alias("inspection_no"), "borough", "street",
                       "zipcode", F.col("longitude"), F.col("latitude"), F.col("i.inspected_at").alias("inspected_at"),
                       F.year(epoch_day(F.col("i.inspected_at"))).alias("year"), F.col("i.grade").alias("grade"),
                       F.col("i.score").alias("score"), F.col("i.score_change").cast("int").alias("score_change"))


RESTAURANT_INSPECTIONS_FLAT_SQL = """
WITH e AS (
  SELECT restaurant_id, borough, address.street AS street, address.zipcode AS zipcode,
         address.coord[1] AS longitude, address.coord[2] AS latitude, u.g, u.pos
  FROM restaurants, LATERAL (SELECT unnest(grades) AS g, unnest(generate_series(1, len(grades))) AS pos) u),
o AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY g.date, pos DESC) AS inspection_no FROM e)
SELECT restaurant_id, CAST(inspection_no AS INTEGER) AS inspection_no, borough, street, zipcode, longitude, latitude,
       g.date AS inspected_at, CAST(year(g.date AT TIME ZONE 'UTC') AS INTEGER) AS year, g.grade AS grade,
       g.score AS score,
       CAST(g.score - lag(g.score) OVER (PARTITION BY restaurant_id ORDER BY inspection_no) AS INTEGER) AS score_change
FROM o
"""


def restaurant_worsening_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants whose inspection scores rose at every inspection (at least two scores)."""
    docs = read_restaurants(spark, data_dir)
    scores = F.filter(F.transform(_date_sorted_grades(), lambda g: g["score"]), lambda s: s.isNotNull())
    d = docs.select("restaurant_id", "name", scores.alias("s")).withColumn("n", F.size("s"))
    rising = F.forall(F.sequence(F.lit(1), F.greatest(F.col("n") - 1, F.lit(1))), lambda i: F.get(F.col("s"), i) > F.get(F.col("s"), i - 1))
    return (d.filter((F.col("n") >= 2) & rising)
            .select("restaurant_id", "name", F.col("n").cast("int").alias("n_scores"),
                    F.get(F.col("s"), 0).alias("first_score"), F.get(F.col("s"), F.col("n") - 1).alias("last_score")))


RESTAURANT_WORSENING_SCORES_SQL = """
WITH e AS (
  SELECT restaurant_id, name, u.g, u.pos
  FROM restaurants, LATERAL (SELECT unnest(grades) AS g, unnest(generate_series(1, len(grades))) AS pos) u
  WHERE u.g.score IS NOT NULL),
o AS (SELECT *, lag(g.score) OVER (PARTITION BY restaurant_id ORDER BY g.date, pos DESC) AS prev,
             row_number() OVER (PARTITION BY restaurant_id ORDER BY g.date, pos DESC) AS k,
             count(*) OVER (PARTITION BY restaurant_id) AS n FROM e)
SELECT restaurant_id, any_value(name) AS name, CAST(max(n) AS INTEGER) AS n_scores,
       max(CASE WHEN k = 1 THEN g.score END) AS first_score, max(CASE WHEN k = n THEN g.score END) AS last_score
FROM o GROUP BY restaurant_id
HAVING max(n) >= 2 AND bool_and(prev IS NULL OR g.score > prev)
"""


def cuisine_top_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cuisine, every restaurant tied at the highest mean inspection score."""
    docs = read_restaurants(spark, data_dir)
    scores = F.filter(F.transform(F.coalesce("grades", F.array()), lambda g: g["score"]), lambda s: s.isNotNull())
    avg = F.aggregate(scores, F.lit(0).cast("bigint"), lambda acc, s: acc + s).cast("double") / F.size(scores)
    per = docs.filter(F.size(scores) > 0).select("cuisine", "restaurant_id", "name", avg.alias("avg_score"))
    best = per.groupBy("cuisine").agg(F.max("avg_score").alias("avg_score"))
    return per.join(best, ["cuisine", "avg_score"], "left_semi").select("cuisine", "restaurant_id", "name", "avg_score")


CUISINE_TOP_AVERAGE_SCORE_SQL = """
WITH a AS (
  SELECT cuisine, restaurant_id, name,
         CAST(list_sum(list_filter(list_transform(grades, lambda g: g.score), lambda s: s IS NOT NULL)) AS DOUBLE)
           / len(list_filter(list_transform(grades, lambda g: g.score), lambda s: s IS NOT NULL)) AS avg_score
  FROM restaurants WHERE len(list_filter(list_transform(grades, lambda g: g.score), lambda s: s IS NOT NULL)) > 0)
SELECT cuisine, restaurant_id, name, avg_score FROM a
WHERE avg_score = (SELECT max(avg_score) FROM a b WHERE b.cuisine = a.cuisine)
"""


def restaurant_grade_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-document summaries computed on the inspection array itself."""
    docs = read_restaurants(spark, data_dir)
    g = F.coalesce(F.col("grades"), F.array())
    scores = F.filter(F.transform(g, lambda e: e["score"]), lambda s: s.isNotNull())
    positions = F.transform(g, lambda e, i: F.struct((i + 1).alias("p"), e["grade"].alias("grade"),
                                                     e["score"].alias("score"), i.alias("i")))
    c_pos = F.transform(F.filter(positions, lambda e: F.coalesce(e["grade"] == "C", F.lit(False))), lambda e: e["p"])
    nonzero = F.transform(F.filter(positions, lambda e: e["score"].isNotNull() & (e["score"] != 0)),
                          lambda e: F.struct(e["i"].alias("index"), e["score"].alias("value")))
    return docs.select(
        "restaurant_id",
        F.size(g).cast("int").alias("n_grades"),
        F.when(F.size(scores) > 0, F.aggregate(scores, F.lit(0).cast("bigint"), lambda a, s: a + s)).alias("score_sum"),
        F.size(F.filter(scores, lambda s: s % 2 != 0)).cast("int").alias("odd_scores"),
        F.array_sort(scores).alias("scores_sorted"),
        c_pos.alias("c_positions"),
        nonzero.alias("nonzero_scores"),
    )


GRADE_ARRAYS_SQL = """
SELECT restaurant_id, CAST(coalesce(len(grades), 0) AS INTEGER) AS n_grades,
  CAST(list_sum(list_filter(list_transform(grades, lambda g: g.score), lambda s: s IS NOT NULL)) AS BIGINT) AS score_sum,
  CAST(coalesce(len(list_filter(list_transform(grades, lambda g: g.score), lambda s: s IS NOT NULL AND s % 2 <> 0)), 0) AS INTEGER)
    AS odd_scores,
  coalesce(list_sort(list_filter(list_transform(grades, lambda g: g.score), lambda s: s IS NOT NULL)), []) AS scores_sorted,
  coalesce(list_filter(list_transform(grades, lambda g, i: CASE WHEN g.grade = 'C' THEN i END), lambda p: p IS NOT NULL), [])
    AS c_positions,
  coalesce(list_transform(list_filter(list_transform(grades, lambda g, i: {'index': i - 1, 'value': g.score}),
                                      lambda e: e.value IS NOT NULL AND e.value <> 0), lambda e: e), []) AS nonzero_scores
FROM restaurants
"""


RESTAURANT_GRADE_KNOWN = ["A", "B", "C", "P", "Z", "Not Yet Graded"]


def restaurant_document_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts for the restaurant documents, written as a check table."""
    docs = read_restaurants(spark, data_dir)
    coord = F.col("address.coord")
    pair = coord.isNotNull() & (F.size(coord) == 2)
    g = F.coalesce(F.col("grades"), F.array())

    def elements(pred):
        return F.sum(F.size(F.filter(g, pred)))

    checks = {
        "documents": F.count(F.lit(1)),
        "repeated_restaurant_id": F.count(F.lit(1)) - F.count_distinct("restaurant_id"),
        "coord_null": F.count_if(coord.isNull()),
        "coord_not_pair": F.count_if(coord.isNotNull() & (F.size(coord) != 2)),
        "coord_zero": F.count_if(pair & (F.get(coord, 0) == 0) & (F.get(coord, 1) == 0)),
        "coord_outside": F.count_if(pair & (~F.get(coord, 0).between(-75, -73) | ~F.get(coord, 1).between(40, 41.5))),
        "zipcode_null": F.count_if(F.col("address.zipcode").isNull()),
        "street_untrimmed": F.count_if(F.col("address.street") != F.trim(F.col("address.street"))),
        "grades_empty": F.count_if(F.size(g) == 0),
        "score_null": elements(lambda e: e["score"].isNull()),
        "score_negative": elements(lambda e: e["score"] < 0),
        "grade_other": elements(lambda e: ~F.coalesce(e["grade"].isin(*RESTAURANT_GRADE_KNOWN), F.lit(False))),
    }
    return replace_table(rel.check_table(docs, checks), "restaurant_document_checks")


# Jobs paired with the SQL that states their result, used by the test suite.
SQL_CHECKS = [
    (street_restaurant_counts, STREET_RESTAURANT_COUNTS_SQL),
    (street_counts_grade_a, STREET_COUNTS_GRADE_A_SQL),
    (street_counts_grade_a_ranked, STREET_COUNTS_GRADE_A_RANKED_SQL),
    (top_street_grade_a_names, TOP_STREET_GRADE_A_NAMES_SQL),
    (bronx_closest_pairs, BRONX_CLOSEST_PAIRS_SQL),
    (restaurant_inspections_flat, RESTAURANT_INSPECTIONS_FLAT_SQL),
    (restaurant_worsening_scores, RESTAURANT_WORSENING_SCORES_SQL),
    (cuisine_top_average_score, CUISINE_TOP_AVERAGE_SCORE_SQL),
    (restaurant_grade_arrays, GRADE_ARRAYS_SQL),
]
