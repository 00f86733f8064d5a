"""Expected-result SQL, in DuckDB's dialect, for the jobs whose result SQL can state.

Each constant computes one job's result over the same tables, registered as
views under their table names.  Tests run both and compare; the SQL is a
second, independent statement of each job's rule, not a code path of the
library.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_NUMBER = r"(?i)[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|infinity)"


def _num(col: str, typ: str = "FLOAT") -> str:
    t = f"trim({col}, {_WS})"
    return (f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN "
            f"(CASE WHEN regexp_full_match({t}, '(?i)[+-]?nan') THEN 'NaN'::{typ} "
            f"ELSE TRY_CAST({t} AS {typ}) END) END)")


def _blank(col: str) -> str:
    return f"({col} IS NULL OR trim({col}, {_WS}) = '')"


def _isnum(col: str) -> str:
    return f"coalesce(regexp_full_match(trim({col}, {_WS}), '{_NUMBER}'), false)"


def _ok(col: str, lo: float = 0, hi: float = 100) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND {col} >= {lo} AND {col} <= {hi})"


_N = ("fat_100g", "carbohydrates_100g", "proteins_100g")

PARSED = (f"SELECT code, {_num('fat_100g')} AS fat_100g, {_num('carbohydrates_100g')} AS carbohydrates_100g, "
          f"{_num('proteins_100g')} AS proteins_100g FROM product_rows")

PARSE_NUTRIENTS_SQL = PARSED

CLEAN_PRODUCTS_SQL = f"SELECT * FROM ({PARSED}) p WHERE {' AND '.join(_ok(c) for c in _N)}"

MASK_OUT_OF_RANGE_SQL = (f"SELECT code, " + ", ".join(f"CASE WHEN {_ok(c)} THEN {c} END AS {c}" for c in _N)
                         + f" FROM ({PARSED}) p")

STAGE_COUNTS_SQL = (
    "SELECT count(*) AS raw_rows, "
    f"count(*) FILTER (WHERE {' OR '.join(f'{c} IS NOT NULL' for c in _N)}) AS any_present_rows, "
    f"count(*) FILTER (WHERE {' AND '.join(f'{_num(c)} IS NOT NULL AND NOT isnan({_num(c)})' for c in _N)}) "
    "AS complete_rows, "
    f"count(*) FILTER (WHERE {' AND '.join(_ok(_num(c)) for c in _N)}) AS clean_rows FROM product_rows")

_PROFILE = (("energy_100g", 4000), ("fat_100g", 100), ("carbohydrates_100g", 100), ("sugars_100g", 100),
            ("proteins_100g", 100), ("salt_100g", 100))

NUTRIENT_COMPLETENESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", "
    f"count(*) FILTER (WHERE {_blank(c)}) AS empty, "
    f"count(*) FILTER (WHERE NOT {_blank(c)} AND NOT {_isnum(c)}) AS unparseable, "
    f"count(*) FILTER (WHERE {_isnum(c)} AND isnan({_num(c)})) AS nan, "
    f"count(*) FILTER (WHERE {_isnum(c)} AND NOT isnan({_num(c)}) AND ({_num(c)} < 0 OR {_num(c)} > {hi})) "
    "AS out_of_range, "
    f"count(*) FILTER (WHERE {_ok(_num(c), 0, hi)}) AS valid FROM product_rows"
    for c, hi in _PROFILE)

QUARANTINE_BAD_ROWS_SQL = (
    "SELECT * FROM (SELECT code, fat_100g, carbohydrates_100g, proteins_100g, CASE "
    f"WHEN {' AND '.join(_blank(c) for c in _N)} THEN 'all_missing' "
    f"WHEN {' OR '.join(_blank(c) for c in _N)} THEN 'missing' "
    f"WHEN {' OR '.join(f'NOT {_isnum(c)}' for c in _N)} THEN 'unparseable' "
    f"WHEN {' OR '.join(f'isnan({_num(c)})' for c in _N)} THEN 'nan' "
    f"WHEN {' OR '.join(f'({_num(c)} < 0 OR {_num(c)} > 100)' for c in _N)} THEN 'out_of_range' "
    "END AS reason FROM product_rows) q WHERE reason IS NOT NULL")

NUTRIENT_VALUES_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", v AS value FROM (SELECT {_num(c, 'DOUBLE')} AS v FROM product_rows) "
    "WHERE v IS NOT NULL AND NOT isnan(v)" for c in _N)

_CLEAN = f"({CLEAN_PRODUCTS_SQL})"


def _z(src: str, stats: str, names=("z_fat", "z_carbs", "z_protein")) -> str:
    return ", ".join(
        f"CASE WHEN coalesce(s{i}, 0) = 0 THEN 0.0 ELSE ({c}::DOUBLE - m{i}) / s{i} END AS {n}"
        for i, (c, n) in enumerate(zip(_N, names)))


_STATS = ", ".join(f"avg({c}::DOUBLE) AS m{i}, stddev_samp({c}::DOUBLE) AS s{i}" for i, c in enumerate(_N))

STANDARDIZED_NUTRIENTS_SQL = (f"WITH c AS {_CLEAN}, s AS (SELECT {_STATS} FROM c) "
                              f"SELECT code, {_z('c', 's')} FROM c, s")

ASSEMBLE_FEATURES_SQL = f"SELECT code, [{', '.join(f'{c}::DOUBLE' for c in _N)}] AS features FROM {_CLEAN} c"

SCALER_FIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i}::INTEGER AS position, avg({c}::DOUBLE) AS mean, "
    f"coalesce(stddev_samp({c}::DOUBLE), 0.0) AS std FROM {_CLEAN} c" for i, c in enumerate(_N))

PREVIEW_ROWS_SQL = f"SELECT * FROM {_CLEAN} c ORDER BY code, {', '.join(_N)} LIMIT 5"

ROWS_PER_CREATOR_SQL = "SELECT creator, count(*) AS rows FROM product_rows GROUP BY creator"

_MART_VEC = ("SELECT mart_id, list_transform(string_split(scaled_features_str, ','), lambda x: CAST(x AS DOUBLE)) AS v "
             "FROM mart_rows WHERE scaled_features_str IS NOT NULL AND scaled_features_str <> ''")

IMPORT_VECTORS_SQL = ("SELECT mart_id, CASE WHEN scaled_features_str IS NULL OR scaled_features_str = '' THEN NULL "
                      "ELSE list_transform(string_split(scaled_features_str, ','), lambda x: CAST(x AS DOUBLE)) END "
                      "AS scaled_features FROM mart_rows")

SCALE_FEATURES_SQL = (f"WITH s AS (SELECT {_STATS} FROM mart_rows) SELECT mart_id, ["
                      + ", ".join(f"CASE WHEN coalesce(s{i}, 0) = 0 THEN 0.0 ELSE ({c}::DOUBLE - m{i}) / s{i} END"
                                  for i, c in enumerate(_N))
                      + "] AS scaled_features FROM mart_rows, s")


def _saved_scaler(model_id: int) -> str:
    pivot = ", ".join(f"max(mean) FILTER (WHERE position = {i}) AS m{i}, max(std) FILTER (WHERE position = {i}) "
                      f"AS s{i}, max(feature) FILTER (WHERE position = {i}) AS f{i}" for i in range(3))
    return f"(SELECT {pivot} FROM saved_scalers WHERE model_id = {model_id})"


APPLY_SAVED_SCALER_SQL = (
    f"SELECT mart_id, [" + ", ".join(
        f"CASE WHEN s{i} = 0 THEN 0.0 ELSE ((CASE f{i} WHEN 'fat_100g' THEN fat_100g WHEN 'carbohydrates_100g' "
        f"THEN carbohydrates_100g ELSE proteins_100g END)::DOUBLE - m{i}) / s{i} END" for i in range(3))
    + f"] AS scaled_features FROM mart_rows, {_saved_scaler(7001)} s")

_THREE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

VALIDATE_MART_ROWS_SQL = (
    "SELECT mart_id, reason FROM (SELECT mart_id, CASE "
    "WHEN scaled_features_str IS NULL OR scaled_features_str = '' THEN 'no_scaled' "
    f"WHEN NOT regexp_full_match(scaled_features_str, '{_THREE},{_THREE},{_THREE}') THEN 'bad_scaled' "
    "WHEN features_str IS NULL OR features_str = '' THEN 'no_features' "
    f"WHEN NOT regexp_full_match(features_str, '{_THREE},{_THREE},{_THREE}') "
    + "".join(f"OR CAST(string_split(features_str, ',')[{i + 1}] AS DOUBLE) <> {c}::DOUBLE " for i, c in enumerate(_N))
    + "THEN 'bad_features' "
    f"WHEN {' OR '.join(f'isnan({c}) OR {c} < 0 OR {c} > 100' for c in _N)} THEN 'out_of_range' "
    "END AS reason FROM mart_rows) WHERE reason IS NOT NULL")


def _nearest(vec_sql: str, model_id: int, keep: str) -> str:
    """Rows of ``vec_sql`` (with ``v`` and ``keep``) with cluster and squared distance of the nearest centroid."""
    return (f"SELECT {keep}, arg_min(cluster, (d, cluster)) AS cluster, min(d) AS distance FROM ("
            f"SELECT {keep}, c.cluster, (v[1] - c.centroid[1])^2 + (v[2] - c.centroid[2])^2 "
            f"+ (v[3] - c.centroid[3])^2 AS d FROM ({vec_sql}) x, "
            f"(SELECT DISTINCT cluster, centroid FROM saved_centroids WHERE model_id = {model_id}) c) "
            f"GROUP BY {keep}")


KMEANS_PREDICT_SQL = (f"SELECT mart_id, cluster::INTEGER AS prediction, distance "
                      f"FROM ({_nearest(_MART_VEC, 7001, 'mart_id')})")

KMEANS_INERTIA_SQL = (f"SELECT 7001::BIGINT AS model_id, count(*) AS rows, coalesce(sum(distance), 0.0) AS inertia "
                      f"FROM ({_nearest(_MART_VEC, 7001, 'mart_id')})")

_MODEL_CLUSTERS = "(SELECT DISTINCT cluster FROM saved_centroids WHERE model_id = 7001)"

INERTIA_BY_CLUSTER_SQL = (
    f"SELECT m.cluster::INTEGER AS cluster, count(p.mart_id) AS rows, coalesce(sum(p.distance), 0.0) AS inertia, "
    f"sqrt(max(p.distance)) AS max_distance FROM {_MODEL_CLUSTERS} m "
    f"LEFT JOIN ({_nearest(_MART_VEC, 7001, 'mart_id')}) p ON p.cluster = m.cluster GROUP BY m.cluster")

CLUSTER_SIZES_SQL = (
    f"SELECT m.cluster::INTEGER AS prediction, count(p.mart_id) AS count FROM {_MODEL_CLUSTERS} m "
    f"LEFT JOIN ({_nearest(_MART_VEC, 7001, 'mart_id')}) p ON p.cluster = m.cluster GROUP BY m.cluster")

CLUSTER_CENTROIDS_UNSCALED_SQL = (
    "SELECT c.cluster::INTEGER AS cluster, "
    + ", ".join(f"CASE WHEN s{i} = 0 THEN m{i} ELSE c.centroid[{i + 1}] * s{i} + m{i} END AS {n}"
                for i, n in enumerate(_N))
    + f" FROM (SELECT DISTINCT cluster, centroid FROM saved_centroids WHERE model_id = 7001) c, {_saved_scaler(7001)} s")

_SCORED_CLEAN = (
    f"SELECT code, {', '.join(_N)}, z_fat, z_carbs, z_protein, [z_fat, z_carbs, z_protein] AS v, "
    "row_number() OVER () AS rid FROM ("
    f"SELECT c.*, {_z('c', 's')} FROM {_CLEAN} c, {_saved_scaler(7001)} s)")

SCORE_PRODUCTS_WITH_SAVED_MODEL_SQL = (
    f"SELECT code, z_fat, z_carbs, z_protein, cluster::INTEGER AS cluster, distance FROM "
    f"({_nearest(_SCORED_CLEAN, 7001, 'rid, code, z_fat, z_carbs, z_protein')})")

NUTRIENT_MEANS_BY_CLUSTER_SQL = (
    f"SELECT m.cluster::INTEGER AS cluster, count(p.rid) AS rows, "
    + ", ".join(f"avg(p.{c}::DOUBLE) AS {c}" for c in _N)
    + f" FROM {_MODEL_CLUSTERS} m LEFT JOIN ({_nearest(_SCORED_CLEAN, 7001, 'rid, ' + ', '.join(_N))}) p "
    "ON p.cluster = m.cluster GROUP BY m.cluster")


def _clusters(table: str, keep: str) -> str:
    """Clean rows of an export with ``keep``, their nutrients and their cluster under the saved model."""
    typed = f"SELECT {keep}, {', '.join(f'{_num(c)} AS {c}' for c in _N)} FROM {table}"
    scaled = (f"SELECT {keep}, {', '.join(_N)}, [z_fat, z_carbs, z_protein] AS v, row_number() OVER () AS rid FROM ("
              f"SELECT p.*, {_z('p', 's')} FROM ({typed}) p, {_saved_scaler(7001)} s WHERE {' AND '.join(_ok(c) for c in _N)})")
    return _nearest(scaled, 7001, f"rid, {keep}, {', '.join(_N)}")


NUTRISCORE_BY_CLUSTER_SQL = (
    "SELECT cluster::INTEGER AS cluster, grade, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS share "
    f"FROM (SELECT cluster, lower(nutriscore_grade) AS grade FROM ({_clusters('product_rows', 'nutriscore_grade')})) "
    "GROUP BY cluster, grade")


def _latest_clusters(table: str) -> str:
    return (f"SELECT code, cluster::INTEGER AS cluster FROM ({_clusters(table, 'code, last_modified_datetime')}) QUALIFY "
            f"row_number() OVER (PARTITION BY code ORDER BY last_modified_datetime DESC, {', '.join(_N)}) = 1")


PRODUCT_CLUSTER_CHANGES_SQL = (
    "SELECT code, o.cluster AS old_cluster, n.cluster AS new_cluster "
    f"FROM ({_latest_clusters('product_rows')}) o FULL JOIN ({_latest_clusters('next_product_rows')}) n USING (code)")


def _quartile_rows(src: str) -> str:
    parts = []
    for c in _N:
        parts.append(
            f"SELECT '{c}' AS \"column\", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, "
            "(list_sort(list(x)))[greatest(1, ceil(0.25 * count(x))::BIGINT)] AS q25, "
            "(list_sort(list(x)))[greatest(1, ceil(0.5 * count(x))::BIGINT)] AS q50, "
            "(list_sort(list(x)))[greatest(1, ceil(0.75 * count(x))::BIGINT)] AS q75, max(x) AS max "
            f"FROM (SELECT {c}::DOUBLE AS x FROM {src} s)")
    return " UNION ALL ".join(parts)


SUMMARY_STATS_EXACT_SQL = _quartile_rows(_CLEAN)

_KEYED_10 = (f"(SELECT * FROM {_CLEAN} c WHERE "
             "('0x' || substr(md5('42:' || code), 1, 8))::UBIGINT < floor(0.1 * 4294967296))")

SAMPLE_SUMMARY_STATS_SQL = _quartile_rows(_KEYED_10)

SAMPLE_PRODUCTS_KEYED_SQL = ("SELECT * FROM product_rows WHERE "
                             "('0x' || substr(md5('42:' || code), 1, 8))::UBIGINT < floor(0.01 * 4294967296)")

_TEXT_TOKENS = ("SELECT lang, unnest(string_split_regex(regexp_replace(text, '(\\r\\n|\\n|\\r)$', ''), "
                "'\\r\\n|\\n|\\r| ')) AS word FROM ingredient_texts WHERE text IS NOT NULL")

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_TEXT_TOKENS}) GROUP BY word"

WORD_COUNT_BY_LANG_SQL = f"SELECT lang, word, count(*) AS count FROM ({_TEXT_TOKENS}) GROUP BY lang, word"

TOP_WORDS_BY_LANG_SQL = (
    "SELECT lang, rank::INTEGER AS rank, word, count FROM (SELECT lang, word, count, row_number() OVER "
    "(PARTITION BY lang ORDER BY count DESC, encode(word) ASC) AS rank FROM "
    f"({WORD_COUNT_BY_LANG_SQL})) WHERE rank <= 10")

TOKEN_TOTALS_SQL = (
    "SELECT count(*) AS texts, "
    "sum(len(string_split_regex(regexp_replace(text, '(\\r\\n|\\n|\\r)$', ''), '\\r\\n|\\n|\\r')))::BIGINT AS lines, "
    "sum(len(string_split_regex(regexp_replace(text, '(\\r\\n|\\n|\\r)$', ''), '\\r\\n|\\n|\\r| ')))::BIGINT "
    f"AS tokens, (SELECT count(DISTINCT word) FROM ({_TEXT_TOKENS})) AS distinct_tokens "
    "FROM ingredient_texts WHERE text IS NOT NULL")

WRITE_WORD_COUNTS_TSV_SQL = f"SELECT word || chr(9) || count::VARCHAR AS line FROM ({WORD_COUNT_SQL})"

TOKENIZE_TEXTS_SQL = (
    "SELECT text_id, (line_no - 1)::INTEGER AS line, (pos - 1)::INTEGER AS position, token FROM ("
    "SELECT text_id, line_no, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS token FROM ("
    "SELECT text_id, line_no, string_split(ln, ' ') AS toks FROM ("
    "SELECT text_id, unnest(range(1, len(ls) + 1)) AS line_no, unnest(ls) AS ln FROM ("
    "SELECT text_id, string_split_regex(regexp_replace(text, '(\\r\\n|\\n|\\r)$', ''), '\\r\\n|\\n|\\r') AS ls "
    "FROM ingredient_texts WHERE text IS NOT NULL))))")


def _clean_revisions(table: str) -> str:
    values = ", ".join(f"{_num(c)} AS {c}" for c in _N)
    return (f"(SELECT * FROM (SELECT code, last_modified_datetime AS t, {values} FROM {table}) r "
            f"WHERE {' AND '.join(_ok(c) for c in _N)})")


PRODUCT_AS_OF_SQL = (
    f"WITH o AS {_clean_revisions('product_rows')}, n AS {_clean_revisions('next_product_rows')}, "
    "b AS (SELECT *, row_number() OVER (PARTITION BY code, t ORDER BY fat_100g, carbohydrates_100g, proteins_100g) AS i FROM o) "
    "SELECT n.code, n.t, n.fat_100g, n.carbohydrates_100g, n.proteins_100g, b.t, b.fat_100g, b.carbohydrates_100g, b.proteins_100g "
    "FROM n LEFT JOIN b ON b.i = 1 AND b.code = n.code AND b.t = (SELECT max(o.t) FROM o WHERE o.code = n.code AND o.t < n.t) "
    "WHERE NOT EXISTS (SELECT 1 FROM product_rows p WHERE p.code = n.code AND p.last_modified_datetime = n.t)")

CURRENT_PRODUCTS_SQL = (
    "SELECT code, t, fat_100g, carbohydrates_100g, proteins_100g FROM (SELECT *, row_number() OVER "
    "(PARTITION BY code ORDER BY t DESC, fat_100g, carbohydrates_100g, proteins_100g) AS i "
    f"FROM {_clean_revisions('product_rows')} c) r WHERE i = 1")

GRADE_ROLLUP_SQL = (
    "WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified_datetime DESC, "
    "countries NULLS FIRST, nutriscore_grade NULLS FIRST, brands NULLS FIRST) AS i FROM product_rows) r WHERE i = 1), "
    f"named AS (SELECT *, list_filter(list_transform(string_split(countries, ','), lambda c: regexp_replace(lower(trim(c, {_WS})), '^[a-z][a-z]:', '')), "
    "lambda c: c <> '') AS names FROM latest), "
    "sold AS (SELECT code, lower(nutriscore_grade) AS grade, brands AS brand, "
    "unnest(CASE WHEN coalesce(len(names), 0) = 0 THEN [NULL] ELSE names END) AS country FROM named) "
    "SELECT CAST(3 - bit_count(grouping(country, grade, brand)) AS INT) AS level, country, grade, brand, count(DISTINCT code) AS products "
    "FROM sold GROUP BY ROLLUP (country, grade, brand)")


def _newest(column: str) -> str:
    """Per code, the column's valid value of the latest revision that has one, the smallest among ties."""
    return (f"(SELECT code, v AS {column} FROM (SELECT code, v, row_number() OVER (PARTITION BY code ORDER BY t DESC, v) AS i FROM "
            f"(SELECT code, last_modified_datetime AS t, {_num(column)} AS v FROM next_product_rows) a WHERE {_ok('v')}) b WHERE i = 1)")


NEWEST_STATED_VALUES_SQL = f"SELECT * FROM {_newest(_N[0])} f JOIN {_newest(_N[1])} c USING (code) JOIN {_newest(_N[2])} p USING (code)"
