"""Reference SQL (DuckDB dialect) for the clean-table queries.

Each constant states, in plain SQL over views named like the tables
(``raw_transactions``, ``landing_files``, ``model_scores``), what a query
returns.  The tests run them in DuckDB and compare with the Spark jobs; they
are written independently of the Spark code and often use another
formulation (``EXISTS`` instead of windows, pair counting for ROC-AUC).

``CLEAN_CTE`` defines ``clean``: the clean transaction table.  Queries over
the clean rows start with it.
"""

# Current version per transaction, its first failed check, and clean columns.
CURRENT_CTE = """
current_lines AS (
    SELECT * FROM raw_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id
                               ORDER BY ingested_at DESC, source_file DESC, line_number DESC) = 1
),
checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              AND regexp_full_match(time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
             THEN try_strptime(date || ' ' || time, '%d/%m/%Y %H:%M:%S') END AS parsed_at
    FROM current_lines
),
validated AS (
    SELECT *,
        CASE WHEN parsed_at IS NULL THEN 'bad_datetime'
             WHEN amount_us IS NOT NULL
                  AND NOT (regexp_full_match(replace(amount_us, ',', ''), '[0-9]+') AND try_cast(replace(amount_us, ',', '') AS BIGINT) IS NOT NULL) THEN 'bad_amount'
             WHEN individual_price_us IS NULL
                  OR (individual_price_us <> '#VALUE!'
                      AND NOT (regexp_full_match(replace(individual_price_us, ',', ''), '[0-9]+') AND try_cast(replace(individual_price_us, ',', '') AS BIGINT) IS NOT NULL))
                  THEN 'bad_price'
             WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
             WHEN customer_id IS NULL THEN 'no_customer'
        END AS reason
    FROM checked
)"""

CLEAN_CTE = "WITH " + CURRENT_CTE + """,
clean AS (
    SELECT transaction_id,
           customer_id,
           CAST(parsed_at AS TIMESTAMP) AS datetime,
           product,
           category,
           CAST(CASE device_type WHEN 'Web' THEN 0 WHEN 'Mobile' THEN 1 END AS INTEGER) AS device_type,
           CAST(CASE delivery_type WHEN 'Normal Delivery' THEN 0 WHEN 'one-day deliver' THEN 1 END AS INTEGER)
               AS delivery_type,
           customer_login_type,
           state,
           CAST(transaction_result AS INTEGER) AS transaction_result,
           coalesce(CAST(replace(amount_us, ',', '') AS BIGINT), 0) AS amount_us,
           CASE WHEN individual_price_us = '#VALUE!'
                THEN coalesce(CAST(replace(amount_us, ',', '') AS BIGINT), 0) // quantity
                ELSE CAST(replace(individual_price_us, ',', '') AS BIGINT) END AS individual_price_us,
           quantity,
           ingested_at,
           individual_price_us = '#VALUE!' AS price_repaired
    FROM validated
    WHERE reason IS NULL
)"""

CLEAN_TRANSACTIONS_SQL = CLEAN_CTE + """
SELECT * EXCLUDE (price_repaired) FROM clean"""

QUARANTINED_TRANSACTIONS_SQL = "WITH " + CURRENT_CTE + """
SELECT transaction_id, reason, source_file, line_number
FROM validated
WHERE reason IS NOT NULL"""

AS_OF_CLEAN_SNAPSHOT_SQL = (
    CLEAN_TRANSACTIONS_SQL.replace(
        "SELECT * FROM raw_transactions\n",
        "SELECT * FROM raw_transactions WHERE ingested_at <= TIMESTAMP '2024-06-30 23:59:59'\n"))

# Clean rows with cutoffs, split, repeat label (EXISTS) and day gap (lag).
LABELLED_CTE = CLEAN_CTE + """,
cutoffs AS (
    SELECT max(datetime) AS max_datetime,
           max(datetime) - INTERVAL 2 MONTH AS test_end,
           max(datetime) - INTERVAL 2 MONTH - INTERVAL 7 DAY AS val_end,
           max(datetime) - INTERVAL 2 MONTH - INTERVAL 14 DAY AS train_end
    FROM clean
),
labelled AS (
    SELECT c.*,
           CASE WHEN c.datetime < k.train_end THEN 'train'
                WHEN c.datetime < k.val_end THEN 'val'
                WHEN c.datetime < k.test_end THEN 'test'
                ELSE 'tail' END AS split,
           CASE WHEN EXISTS (SELECT 1 FROM clean n
                             WHERE n.customer_id = c.customer_id
                               AND n.datetime > c.datetime
                               AND n.datetime <= c.datetime + INTERVAL 60 DAY) THEN 1 ELSE 0 END AS target,
           coalesce((epoch_us(c.datetime) - epoch_us(lag(c.datetime) OVER (
                        PARTITION BY c.customer_id ORDER BY c.datetime, c.transaction_id)))
                    // 86400000000, 0) AS days_since_last_order,
           c.datetime + INTERVAL 60 DAY <= k.max_datetime AS complete
    FROM clean c CROSS JOIN cutoffs k
)"""

REPEAT_LABEL_SQL = LABELLED_CTE + """
SELECT transaction_id, customer_id, datetime, target FROM labelled"""

DAYS_SINCE_LAST_ORDER_SQL = LABELLED_CTE + """
SELECT transaction_id, days_since_last_order FROM labelled"""

CALENDAR_FEATURES_SQL = CLEAN_CTE + """
SELECT transaction_id,
       CAST(hour(datetime) BETWEEN 9 AND 17 AS INTEGER) AS is_working_time,
       CAST(isodow(datetime) >= 6 AS INTEGER) AS is_weekend,
       CAST(month(datetime) AS INTEGER) AS month,
       CAST(year(datetime) AS INTEGER) AS year,
       monthname(datetime) AS month_name
FROM clean"""

SPLIT_CUTOFFS_SQL = LABELLED_CTE + """
SELECT max_datetime, train_end, val_end, test_end FROM cutoffs"""

TIME_SPLIT_SQL = LABELLED_CTE + """
SELECT transaction_id, datetime, split FROM labelled"""

_SPLIT_NAMES = """
names(split) AS (VALUES ('train'), ('val'), ('test'), ('tail'))"""

SPLIT_SIZES_SQL = LABELLED_CTE + "," + _SPLIT_NAMES + """
SELECT n.split,
       count(l.transaction_id) AS rows,
       round(count(l.transaction_id) / (SELECT count(*) FROM clean), 2) AS share
FROM names n LEFT JOIN labelled l ON l.split = n.split
GROUP BY n.split"""

LABEL_RATE_BY_SPLIT_SQL = LABELLED_CTE + "," + _SPLIT_NAMES + """
SELECT n.split,
       count(l.transaction_id) AS rows,
       coalesce(sum(l.target), 0) AS positives,
       CASE WHEN count(l.transaction_id) > 0 THEN sum(l.target) / count(l.transaction_id) END AS label_rate
FROM names n LEFT JOIN labelled l ON l.split = n.split
GROUP BY n.split"""

CHRONOLOGICAL_ORDER_SQL = CLEAN_CTE + """
SELECT transaction_id, datetime,
       row_number() OVER (ORDER BY datetime, transaction_id) AS position
FROM clean"""

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at, source_file, line_number) AS INTEGER) AS position, *
FROM (SELECT DISTINCT * FROM raw_transactions)
ORDER BY position
LIMIT 5"""

HOT_CUSTOMERS_SQL = CLEAN_CTE + """
SELECT customer_id, count(*) AS transactions,
       count(*) / (SELECT count(*) FROM clean) AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, customer_id) AS INTEGER) AS rank
FROM clean
GROUP BY customer_id
ORDER BY transactions DESC, customer_id
LIMIT 10"""

POINT_IN_TIME_CUSTOMER_FEATURES_SQL = CLEAN_CTE + """
SELECT c.transaction_id,
       count(p.transaction_id) AS prior_orders,
       avg(p.amount_us) AS prior_avg_bill,
       avg(p.individual_price_us) AS prior_avg_price_per_item,
       avg(p.quantity) AS prior_avg_quantity,
       (epoch_us(c.datetime) - epoch_us(max(p.datetime))) // 86400000000 AS days_since_prior
FROM clean c
LEFT JOIN clean p ON p.customer_id = c.customer_id AND p.datetime < c.datetime
GROUP BY c.transaction_id, c.datetime"""

_TRAIN_PROFILE = """
profile AS (
    SELECT customer_id,
           count(transaction_id) AS customer_num_of_transactions,
           avg(days_since_last_order) AS average_days_between_orders,
           avg(amount_us) AS customer_avg_bill,
           avg(individual_price_us) AS customer_avg_price_per_item,
           avg(quantity) AS customer_avg_quantity
    FROM labelled WHERE split = 'train'
    GROUP BY customer_id
),
full_profile AS (
    SELECT customer_id,
           count(transaction_id) AS customer_num_of_transactions,
           avg(days_since_last_order) AS average_days_between_orders,
           avg(amount_us) AS customer_avg_bill,
           avg(individual_price_us) AS customer_avg_price_per_item,
           avg(quantity) AS customer_avg_quantity
    FROM labelled
    GROUP BY customer_id
)"""

CUSTOMER_PROFILE_SQL = LABELLED_CTE + "," + _TRAIN_PROFILE + """
SELECT * FROM profile"""

TRAIN_CUSTOMER_FEATURES_SQL = LABELLED_CTE + "," + _TRAIN_PROFILE + """
SELECT l.transaction_id, l.customer_id, p.* EXCLUDE (customer_id)
FROM labelled l JOIN profile p USING (customer_id)
WHERE l.split = 'train'"""

CUSTOMER_PROFILE_LOOKUP_SQL = LABELLED_CTE + "," + _TRAIN_PROFILE + """
SELECT l.transaction_id, l.split,
       coalesce(p.customer_num_of_transactions, 0) AS customer_num_of_transactions,
       coalesce(p.average_days_between_orders, 0) AS average_days_between_orders,
       coalesce(p.customer_avg_bill, 0) AS customer_avg_bill,
       coalesce(p.customer_avg_price_per_item, 0) AS customer_avg_price_per_item,
       coalesce(p.customer_avg_quantity, 0) AS customer_avg_quantity
FROM labelled l LEFT JOIN profile p USING (customer_id)
WHERE l.split IN ('val', 'test')"""

FULL_DATASET_PROFILE_SQL = LABELLED_CTE + "," + _TRAIN_PROFILE + """
SELECT l.transaction_id, l.customer_id, p.* EXCLUDE (customer_id)
FROM labelled l JOIN full_profile p USING (customer_id)"""

_ENCODED = ["product", "state", "category", "customer_login_type"]

_FIT = """
train AS (SELECT * FROM labelled WHERE split = 'train'),
fit AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS train_rows,"
    f" avg(target) AS target_mean FROM train WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in _ENCODED) + """
    UNION ALL
    SELECT v.column_name, NULL, count(*), avg(t.target)
    FROM train t CROSS JOIN (VALUES ('product'), ('state'), ('category'), ('customer_login_type'))
         v(column_name)
    GROUP BY v.column_name
),
prior AS (SELECT avg(target) AS p FROM train),
ds AS (
    SELECT split AS dataset, * FROM labelled WHERE split <> 'tail'
    UNION ALL
    SELECT 'full' AS dataset, * FROM labelled
),
encoded AS (
    SELECT ds.*, """ + ",\n           ".join(
    f"CASE WHEN ds.dataset = 'train' AND ds.{c} IS NULL THEN NULL"
    f" ELSE coalesce((SELECT f.target_mean FROM fit f WHERE f.column_name = '{c}'"
    f" AND f.value = CAST(ds.{c} AS VARCHAR)), (SELECT p FROM prior)) END AS {c}_encoded"
    for c in _ENCODED) + """
    FROM ds
)"""

TARGET_ENCODING_FIT_SQL = LABELLED_CTE + "," + _FIT + """
SELECT * FROM fit"""

TARGET_ENCODE_SQL = LABELLED_CTE + "," + _FIT + """
SELECT dataset, transaction_id, """ + ", ".join(f"{c}_encoded" for c in _ENCODED) + """
FROM encoded"""

_DATASETS = LABELLED_CTE + "," + _FIT + "," + _TRAIN_PROFILE + """,
datasets AS (
    SELECT e.dataset, e.transaction_id, e.customer_id, e.device_type, e.delivery_type,
           e.transaction_result, e.amount_us, e.individual_price_us, e.quantity,
           CAST(year(e.datetime) AS INTEGER) AS year, CAST(month(e.datetime) AS INTEGER) AS month,
           e.days_since_last_order,
           CAST(hour(e.datetime) BETWEEN 9 AND 17 AS INTEGER) AS is_working_time,
           CAST(isodow(e.datetime) >= 6 AS INTEGER) AS is_weekend,
           e.product_encoded, e.state_encoded, e.category_encoded, e.customer_login_type_encoded,
           CASE WHEN e.dataset = 'full' THEN f.average_days_between_orders
                ELSE coalesce(p.average_days_between_orders, 0) END AS average_days_between_orders,
           CASE WHEN e.dataset = 'full' THEN f.customer_num_of_transactions
                ELSE coalesce(p.customer_num_of_transactions, 0) END AS customer_num_of_transactions,
           CASE WHEN e.dataset = 'full' THEN f.customer_avg_bill
                ELSE coalesce(p.customer_avg_bill, 0) END AS customer_avg_bill,
           CASE WHEN e.dataset = 'full' THEN f.customer_avg_price_per_item
                ELSE coalesce(p.customer_avg_price_per_item, 0) END AS customer_avg_price_per_item,
           CASE WHEN e.dataset = 'full' THEN f.customer_avg_quantity
                ELSE coalesce(p.customer_avg_quantity, 0) END AS customer_avg_quantity,
           e.target
    FROM encoded e
    LEFT JOIN profile p ON p.customer_id = e.customer_id
    LEFT JOIN full_profile f ON f.customer_id = e.customer_id
)"""

BUILD_FEATURE_DATASETS_SQL = _DATASETS + """
SELECT * FROM datasets"""

_FEATURES = [
    "transaction_id", "customer_id", "device_type", "delivery_type", "transaction_result",
    "amount_us", "individual_price_us", "quantity", "year", "month",
    "days_since_last_order", "is_working_time", "is_weekend",
    "product_encoded", "state_encoded", "category_encoded", "customer_login_type_encoded",
    "average_days_between_orders", "customer_num_of_transactions", "customer_avg_bill",
    "customer_avg_price_per_item", "customer_avg_quantity",
]
_CHECKED = _FEATURES + ["target"]

FEATURE_MATRIX_SQL = _DATASETS + """
SELECT dataset, transaction_id,
       [""" + ", ".join(f"CAST({c} AS DOUBLE)" for c in _FEATURES) + """] AS features,
       target AS label
FROM datasets"""

TRAIN_VAL_UNION_SQL = _DATASETS + """
SELECT dataset, transaction_id, target AS label FROM datasets WHERE dataset IN ('train', 'val')"""

FEATURE_QUALITY_GATES_SQL = _DATASETS + """,
names(dataset) AS (VALUES ('train'), ('val'), ('test'), ('full')),
dups AS (
    SELECT dataset, count(*) - count(DISTINCT (""" + ", ".join(_CHECKED) + """)) AS violations
    FROM datasets GROUP BY dataset
),
nulls AS (
    """ + "\n    UNION ALL\n    ".join(
    f"SELECT n.dataset, '{c}' AS column_name, count(d.dataset) - count(d.{c}) AS violations"
    f" FROM names n LEFT JOIN datasets d USING (dataset) GROUP BY n.dataset"
    for c in _CHECKED) + """
)
SELECT n.dataset, 'duplicates' AS "check", '*' AS column_name, coalesce(d.violations, 0) AS violations
FROM names n LEFT JOIN dups d USING (dataset)
UNION ALL
SELECT dataset, 'nulls', column_name, violations FROM nulls
UNION ALL
SELECT n.dataset, 'numeric', c.column_name, 0
FROM names n CROSS JOIN (VALUES """ + ", ".join(f"('{c}')" for c in _CHECKED) + """) c(column_name)"""

STRATIFIED_FOLDS_SQL = LABELLED_CTE + """,
ranked AS (
    SELECT transaction_id, target,
           row_number() OVER (PARTITION BY target ORDER BY datetime, transaction_id) - 1 AS i,
           count(*) OVER (PARTITION BY target) AS n
    FROM labelled WHERE split = 'train'
)
SELECT transaction_id, target,
       CAST(CASE WHEN i < (n % 5) * (n // 5 + 1) THEN i // (n // 5 + 1)
                 ELSE (n % 5) + (i - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
FROM ranked"""

_RAW_COLUMNS = [
    "transaction_id", "customer_id", "date", "time", "product", "category",
    "gender", "device_type", "delivery_type", "customer_login_type", "state",
    "state_1", "country", "city", "year_month", "transaction_result",
    "amount_us", "individual_price_us", "quantity", "source_file", "line_number", "ingested_at",
]
_BUSINESS = _RAW_COLUMNS[:19]
_CLEAN_COLUMNS = [
    "transaction_id", "customer_id", "datetime", "product", "category",
    "device_type", "delivery_type", "customer_login_type", "state",
    "transaction_result", "amount_us", "individual_price_us", "quantity", "ingested_at",
]

TABLE_SHAPE_SQL = CLEAN_CTE + """
SELECT 'raw' AS table_name, count(*) AS rows, 22 AS columns FROM raw_transactions
UNION ALL
SELECT 'clean', count(*), 14 FROM clean"""

COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"'{'timestamp_ntz' if c == 'ingested_at' else 'bigint' if c in ('transaction_id', 'customer_id', 'transaction_result', 'quantity', 'line_number') else 'string'}'"
    f" AS data_type, count({c}) AS non_null FROM raw_transactions"
    for i, c in enumerate(_RAW_COLUMNS))

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls FROM raw_transactions"
    for c in _RAW_COLUMNS)

DUPLICATE_COUNT_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_transactions)) AS exact_repeats,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT """ + ", ".join(_BUSINESS) + """
                                         FROM raw_transactions)) AS business_repeats
FROM raw_transactions"""

DISTINCT_COUNTS_SQL = CLEAN_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM clean"
    for c in _CLEAN_COLUMNS)

_DESCRIBED = ["transaction_id", "customer_id", "device_type", "delivery_type",
              "transaction_result", "amount_us", "individual_price_us", "quantity"]

DESCRIBE_NUMERIC_SQL = CLEAN_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,"
    f" min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,"
    f" quantile_cont({c}, 0.75) AS q3, max({c})::DOUBLE AS max FROM clean"
    for c in _DESCRIBED) + """
UNION ALL
SELECT 'datetime', count(datetime), avg(epoch(datetime)), NULL, min(epoch(datetime)),
       quantile_cont(epoch(datetime), 0.25), quantile_cont(epoch(datetime), 0.5),
       quantile_cont(epoch(datetime), 0.75), max(epoch(datetime))
FROM clean"""

COLUMNS_EQUAL_SQL = """
SELECT count(*) FILTER (WHERE NOT coalesce(state = state_1, false)) = 0 AS all_equal,
       count(*) FILTER (WHERE NOT coalesce(state = state_1, false)) AS mismatched_rows
FROM raw_transactions"""

_CURRENT_ROWS = """
WITH current_rows AS (
    SELECT * FROM raw_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id
                               ORDER BY ingested_at DESC, source_file DESC, line_number DESC) = 1
)"""

VALUE_COUNTS_SQL = _CURRENT_ROWS + """,
stacked AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM current_rows"
    f" WHERE {c} IS NOT NULL"
    for c in ["product", "category", "gender", "device_type", "state", "customer_login_type"]) + """
),
counted AS (SELECT column_name, value, count(*) AS count FROM stacked GROUP BY ALL)
SELECT column_name, value, count,
       count / sum(count) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "binary")
            AS INTEGER) AS rank
FROM counted"""

MONTHLY_COUNTS_SQL = CLEAN_CTE + """,
m AS (
    SELECT CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
           monthname(datetime) AS month_name, count(*) AS transaction_count
    FROM clean GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (ORDER BY year, month_name DESC) AS INTEGER) AS position FROM m"""

MONTHLY_AVERAGE_BY_MONTH_NAME_SQL = CLEAN_CTE + """,
m AS (
    SELECT year(datetime) AS year, CAST(month(datetime) AS INTEGER) AS month,
           monthname(datetime) AS month_name, count(*) AS transaction_count
    FROM clean GROUP BY ALL
)
SELECT month, month_name, count(*) AS years, avg(transaction_count) AS avg_count
FROM m GROUP BY month, month_name"""

DEPENDENCY_CHECK_SQL = _CURRENT_ROWS + """,
pairs AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT '{a}' AS determinant, '{b}' AS dependent, CAST({a} AS VARCHAR) AS det,"
    f" count(DISTINCT {b}) AS deps FROM current_rows"
    f" WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}"
    for a, b in [("state", "city"), ("state", "state_1"), ("product", "category"),
                 ("customer_id", "gender"), ("customer_id", "state"),
                 ("customer_id", "customer_login_type")]) + """
)
SELECT determinant, dependent, count(*) AS groups,
       count(*) FILTER (WHERE deps > 1) AS violating_groups,
       count(*) FILTER (WHERE deps > 1) = 0 AS holds
FROM pairs GROUP BY determinant, dependent"""

GENDER_CONFLICTS_SQL = _CURRENT_ROWS + """
SELECT customer_id,
       count(*) FILTER (WHERE gender = 'Male') AS male_rows,
       count(*) FILTER (WHERE gender = 'Female') AS female_rows
FROM current_rows
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING male_rows > 0 AND female_rows > 0"""

RECONCILE_LANDING_FILES_SQL = """
WITH landed AS (
    SELECT source_file, count(DISTINCT line_number) AS landed_lines, count(*) AS raw_rows
    FROM raw_transactions GROUP BY source_file
),
files AS (
    SELECT coalesce(m.source_file, l.source_file) AS source_file, m.declared_rows,
           m.source_file IS NOT NULL AS listed,
           coalesce(l.landed_lines, 0) AS landed_lines, coalesce(l.raw_rows, 0) AS raw_rows
    FROM landing_files m FULL OUTER JOIN landed l ON m.source_file = l.source_file
)
SELECT source_file, 'missing' AS status, declared_rows, landed_lines, raw_rows FROM files
WHERE listed AND landed_lines = 0
UNION ALL
SELECT source_file, 'unlisted', declared_rows, landed_lines, raw_rows FROM files
WHERE NOT listed AND landed_lines > 0
UNION ALL
SELECT source_file, 'count_mismatch', declared_rows, landed_lines, raw_rows FROM files
WHERE listed AND landed_lines > 0 AND landed_lines <> declared_rows
UNION ALL
SELECT source_file, 'loaded_twice', declared_rows, landed_lines, raw_rows FROM files
WHERE raw_rows > landed_lines"""

_TEXT = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _BUSINESS)

REDELIVERY_REPORT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM raw_transactions),
ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY transaction_id
                              ORDER BY ingested_at, source_file, line_number) AS first_rank,
           row_number() OVER (PARTITION BY transaction_id
                              ORDER BY ingested_at DESC, source_file DESC, line_number DESC) AS last_rank
    FROM lines
),
stats AS (
    SELECT transaction_id, count(*) AS landings,
           count(DISTINCT (""" + ", ".join(_BUSINESS) + """)) AS versions,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM lines GROUP BY transaction_id HAVING count(*) >= 2
),
firsts AS (SELECT transaction_id, """ + _TEXT + """ FROM ordered WHERE first_rank = 1),
lasts AS (SELECT transaction_id, """ + _TEXT + """ FROM ordered WHERE last_rank = 1)
SELECT s.*,
       list_filter([""" + ", ".join(
    f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _BUSINESS) + """],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM stats s JOIN firsts f USING (transaction_id) JOIN lasts l USING (transaction_id)"""

LATE_ARRIVAL_REPORT_SQL = """
WITH lines AS (
    SELECT DISTINCT source_file, line_number, ingested_at,
           CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND regexp_full_match(time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(date || ' ' || time, '%d/%m/%Y %H:%M:%S') END AS t
    FROM raw_transactions
)
SELECT CAST(ingested_at AS DATE) AS landing_date, count(*) AS lines,
       count(*) FILTER (WHERE t IS NULL) AS unparsed_lines,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(t) > CAST(259200000000 AS BIGINT)) AS late_lines,
       max((epoch_us(ingested_at) - epoch_us(t)) // 86400000000) AS max_lag_days
FROM lines GROUP BY 1"""

PRICE_REPAIR_SUMMARY_SQL = CLEAN_CTE + """
SELECT product, count(*) AS rows, count(*) FILTER (WHERE price_repaired) AS repaired_rows,
       avg(individual_price_us) FILTER (WHERE NOT price_repaired) AS avg_listed_price,
       avg(individual_price_us) FILTER (WHERE price_repaired) AS avg_repaired_price
FROM clean GROUP BY product"""

LABEL_REVISIONS_SQL = LABELLED_CTE + """,
first_landing AS (SELECT transaction_id, min(ingested_at) AS f FROM raw_transactions GROUP BY 1),
marked AS (
    SELECT c.*,
           CASE WHEN EXISTS (SELECT 1 FROM clean n JOIN first_landing fl USING (transaction_id)
                             WHERE n.customer_id = c.customer_id
                               AND n.datetime > c.datetime
                               AND n.datetime <= c.datetime + INTERVAL 60 DAY
                               AND fl.f <= c.datetime + INTERVAL 60 DAY) THEN 1 ELSE 0 END AS on_time
    FROM labelled c
)
SELECT CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
       count(*) AS rows, sum(target) AS positives, sum(on_time) AS on_time_positives,
       sum(target) - sum(on_time) AS revised
FROM marked GROUP BY ALL"""

REPEAT_RATE_BY_PRODUCT_SQL = LABELLED_CTE + """,
per AS (
    SELECT product, count(*) AS rows, sum(target) AS positives, sum(target) / count(*) AS repeat_rate
    FROM labelled WHERE complete AND product IS NOT NULL GROUP BY product
)
SELECT *, CAST(row_number() OVER (ORDER BY repeat_rate DESC, rows DESC, product COLLATE "binary")
               AS INTEGER) AS rank
FROM per"""

REPEAT_RATE_ROLLUP_SQL = LABELLED_CTE + """
SELECT 3 AS level, state, device_type, customer_login_type, count(*) AS rows, sum(target) AS positives,
       sum(target) / count(*) AS repeat_rate
FROM labelled WHERE complete GROUP BY state, device_type, customer_login_type
UNION ALL
SELECT 2, state, device_type, NULL, count(*), sum(target), sum(target) / count(*)
FROM labelled WHERE complete GROUP BY state, device_type
UNION ALL
SELECT 1, state, NULL, NULL, count(*), sum(target), sum(target) / count(*)
FROM labelled WHERE complete GROUP BY state
UNION ALL
SELECT 0, NULL, NULL, NULL, count(*), sum(target), sum(target) / count(*)
FROM labelled WHERE complete"""

LABEL_RATE_BY_WEEK_SQL = LABELLED_CTE + """
SELECT CAST(date_trunc('week', datetime) AS DATE) AS week_start, count(*) AS rows,
       sum(target) AS positives, sum(target) / count(*) AS rate, bool_and(complete) AS complete
FROM labelled GROUP BY 1"""

REPEAT_LABEL_HORIZON_SWEEP_SQL = CLEAN_CTE + """,
h(horizon_days) AS (VALUES (7), (14), (30), (60), (90)),
latest AS (SELECT max(datetime) AS m FROM clean),
eligible AS (
    SELECT h.horizon_days, c.*,
           EXISTS (SELECT 1 FROM clean n WHERE n.customer_id = c.customer_id
                   AND n.datetime > c.datetime
                   AND n.datetime <= c.datetime + h.horizon_days * INTERVAL 1 DAY) AS positive
    FROM h CROSS JOIN clean c CROSS JOIN latest
    WHERE c.datetime + h.horizon_days * INTERVAL 1 DAY <= latest.m
)
SELECT h.horizon_days, count(e.transaction_id) AS rows, count(*) FILTER (WHERE e.positive) AS positives,
       CASE WHEN count(e.transaction_id) > 0
            THEN count(*) FILTER (WHERE e.positive) / count(e.transaction_id) END AS rate
FROM h LEFT JOIN eligible e USING (horizon_days) GROUP BY h.horizon_days"""

CUSTOMER_COHORT_ACTIVITY_SQL = CLEAN_CTE + """,
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(datetime)) AS DATE) AS cohort_month
    FROM clean GROUP BY customer_id
),
activity AS (
    SELECT k.cohort_month,
           CAST(date_diff('month', k.cohort_month, CAST(date_trunc('month', c.datetime) AS DATE))
                AS INTEGER) AS months_since,
           c.customer_id
    FROM clean c JOIN cohorts k USING (customer_id)
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT a.cohort_month, a.months_since, count(DISTINCT a.customer_id) AS customers, count(*) AS rows,
       s.cohort_size, count(DISTINCT a.customer_id) / s.cohort_size AS retention
FROM activity a JOIN sizes s USING (cohort_month)
GROUP BY a.cohort_month, a.months_since, s.cohort_size"""

_SCORED = LABELLED_CTE + """,
latest_scores AS (
    SELECT * FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY transaction_id, model
                               ORDER BY scored_at DESC, score_id DESC) = 1
),
scored AS (
    SELECT s.transaction_id, s.model, s.model_version, s.probability, l.target, l.split,
           l.datetime, l.complete
    FROM latest_scores s JOIN labelled l USING (transaction_id)
    WHERE s.probability IS NOT NULL
),
pairs AS (
    SELECT p.model, p.split,
           sum(CASE WHEN p.probability > n.probability THEN 1.0
                    WHEN p.probability = n.probability THEN 0.5 ELSE 0 END) AS wins
    FROM scored p JOIN scored n ON p.model = n.model AND p.split = n.split
    WHERE p.target = 1 AND n.target = 0
    GROUP BY p.model, p.split
),
auc AS (
    SELECT s.model, s.split, count(*) AS n, sum(s.target) AS positives,
           CASE WHEN sum(s.target) > 0 AND sum(1 - s.target) > 0
                THEN any_value(p.wins) / (sum(s.target) * sum(1 - s.target)) END AS roc_auc
    FROM scored s LEFT JOIN pairs p ON p.model = s.model AND p.split = s.split
    GROUP BY s.model, s.split
)"""

LATEST_MODEL_SCORES_SQL = _SCORED + """
SELECT transaction_id, model, model_version, probability, target, split FROM scored"""

ROC_AUC_SQL = _SCORED + """
SELECT * FROM auc"""

LOG_LOSS_SQL = _SCORED + """
SELECT model, split, count(*) AS n,
       avg(-(target * ln(greatest(least(probability, 1 - 1e-15), 1e-15))
             + (1 - target) * ln(1 - greatest(least(probability, 1 - 1e-15), 1e-15)))) AS log_loss
FROM scored GROUP BY model, split"""

SELECT_CHAMPION_SQL = _SCORED + """,
v AS (
    SELECT max(roc_auc) FILTER (WHERE model = 'random_forest') AS rf_auc,
           max(roc_auc) FILTER (WHERE model = 'boosted_trees') AS bt_auc
    FROM auc WHERE split = 'val'
)
SELECT CASE WHEN rf_auc IS NULL OR bt_auc IS NULL THEN NULL
            WHEN bt_auc > rf_auc THEN 'boosted_trees' ELSE 'random_forest' END AS champion,
       rf_auc, bt_auc
FROM v"""

ATTACH_PREDICTIONS_SQL = _SCORED + """
SELECT transaction_id, any_value(target) AS y_true,
       max(probability) FILTER (WHERE model = 'random_forest') AS y_pred_rf,
       max(probability) FILTER (WHERE model = 'boosted_trees') AS y_pred_xgb
FROM scored WHERE split = 'val' GROUP BY transaction_id"""

ERROR_COMPARISON_SQL = _SCORED + """,
side AS (
    SELECT transaction_id, any_value(target) AS y_true,
           max(probability) FILTER (WHERE model = 'random_forest') AS rf,
           max(probability) FILTER (WHERE model = 'boosted_trees') AS bt
    FROM scored WHERE split = 'val' GROUP BY transaction_id
),
judged AS (
    SELECT *, CAST(rf >= 0.5 AS INTEGER) <> y_true AS rf_wrong,
              CAST(bt >= 0.5 AS INTEGER) <> y_true AS bt_wrong
    FROM side WHERE rf IS NOT NULL AND bt IS NOT NULL
)
SELECT y_true, CASE WHEN rf_wrong AND bt_wrong THEN 'both' WHEN rf_wrong THEN 'rf_only'
                    ELSE 'bt_only' END AS wrong_by,
       count(*) AS rows, avg(rf) AS avg_rf, avg(bt) AS avg_bt
FROM judged WHERE rf_wrong OR bt_wrong GROUP BY ALL"""

SCORE_CALIBRATION_SQL = _SCORED + """
SELECT model, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
       avg(probability) AS mean_probability, avg(target) AS observed_rate
FROM scored GROUP BY ALL"""

MONITOR_MODEL_SCORES_SQL = _SCORED.replace("FROM latest_scores s JOIN labelled l USING (transaction_id)\n    WHERE s.probability IS NOT NULL", "FROM latest_scores s JOIN labelled l USING (transaction_id)\n    WHERE s.probability IS NOT NULL AND l.complete").replace("l.split,\n           l.datetime", "CAST(date_trunc('week', l.datetime) AS VARCHAR) AS split,\n           l.datetime") + """
SELECT model, CAST(split AS DATE) AS week_start, n, positives, roc_auc,
       (SELECT avg(-(s.target * ln(greatest(least(s.probability, 1 - 1e-15), 1e-15))
                     + (1 - s.target) * ln(1 - greatest(least(s.probability, 1 - 1e-15), 1e-15))))
        FROM scored s WHERE s.model = auc.model AND s.split = auc.split) AS log_loss
FROM auc"""

SCORE_DRIFT_SQL = _SCORED + """,
binned AS (
    SELECT model, CASE WHEN split <> 'train' THEN CAST(date_trunc('week', datetime) AS DATE) END
           AS week_start, least(floor(probability * 10), 9) AS bin, count(*) AS c
    FROM scored WHERE probability BETWEEN 0 AND 1 GROUP BY ALL
),
weeks AS (
    SELECT model, week_start, sum(c) AS n FROM binned WHERE week_start IS NOT NULL GROUP BY ALL
),
training AS (
    SELECT model, sum(c) AS train_n FROM binned WHERE week_start IS NULL GROUP BY ALL
),
shares AS (
    SELECT w.model, w.week_start, w.n, coalesce(t.train_n, 0) AS train_n,
           greatest(coalesce(a.c, 0) / w.n, 0.0001) AS a,
           greatest(coalesce(e.c, 0) / t.train_n, 0.0001) AS e
    FROM weeks w CROSS JOIN range(10) b(bin)
    LEFT JOIN training t ON t.model = w.model
    LEFT JOIN binned a ON a.model = w.model AND a.week_start = w.week_start AND a.bin = b.bin
    LEFT JOIN binned e ON e.model = w.model AND e.week_start IS NULL AND e.bin = b.bin
)
SELECT model, week_start, CAST(n AS BIGINT) AS n, CAST(train_n AS BIGINT) AS train_n,
       CASE WHEN train_n > 0 THEN sum((a - e) * ln(a / e)) END AS psi
FROM shares GROUP BY model, week_start, shares.n, shares.train_n"""

STREAM_REPEAT_LABELS_SQL = LABELLED_CTE + """
SELECT transaction_id, customer_id, datetime, target FROM labelled WHERE complete"""

STREAM_HOURLY_ACTIVITY_SQL = CLEAN_CTE + """
SELECT date_trunc('hour', datetime) AS window_start, state, count(*) AS orders,
       sum(amount_us) AS amount
FROM clean GROUP BY ALL"""

STREAM_BUYING_SPELLS_SQL = CLEAN_CTE + """,
marked AS (
    SELECT *, coalesce(datetime > lag(datetime) OVER by_time + INTERVAL 60 DAY, true) AS opens
    FROM clean WINDOW by_time AS (PARTITION BY customer_id ORDER BY datetime, transaction_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id
                                            ORDER BY datetime, transaction_id) AS spell
    FROM marked
)
SELECT customer_id, min(datetime) AS spell_start, max(datetime) AS spell_end, count(*) AS orders,
       sum(amount_us) AS amount,
       max(datetime) + INTERVAL 60 DAY < (SELECT max(datetime) FROM clean) AS lapsed
FROM numbered GROUP BY customer_id, spell"""

CUSTOMER_RFM_SQL = CLEAN_CTE + """
SELECT customer_id,
       (epoch_us((SELECT max(datetime) FROM clean)) - epoch_us(max(datetime))) // 86400000000
           AS recency_days,
       count(*) AS orders, sum(amount_us) AS revenue, sum(amount_us) / count(*) AS avg_order_value,
       min(datetime) AS first_order, max(datetime) AS last_order
FROM clean GROUP BY customer_id"""

SCORES_IN_FORCE_SQL = CLEAN_CTE + """,
held AS (
    SELECT c.customer_id, s.* FROM model_scores s JOIN clean c USING (transaction_id)
    WHERE s.probability IS NOT NULL
),
ranked AS (
    SELECT c.transaction_id, h.model, h.probability, h.scored_at
    FROM clean c JOIN held h ON h.customer_id = c.customer_id AND h.scored_at <= c.datetime
    QUALIFY row_number() OVER (PARTITION BY c.transaction_id, h.model
                               ORDER BY h.scored_at DESC, h.score_id DESC) = 1
)
SELECT c.transaction_id, c.customer_id, c.datetime,
       f.probability AS rf_probability, f.scored_at AS rf_scored_at,
       b.probability AS bt_probability, b.scored_at AS bt_scored_at
FROM clean c
LEFT JOIN ranked f ON f.transaction_id = c.transaction_id AND f.model = 'random_forest'
LEFT JOIN ranked b ON b.transaction_id = c.transaction_id AND b.model = 'boosted_trees'"""

# Placements by comparing every positive order with every negative one.
CHAMPION_LEAD_SQL = _SCORED + """,
side AS (
    SELECT transaction_id, any_value(target) AS y,
           max(probability) FILTER (WHERE model = 'random_forest') AS rf,
           max(probability) FILTER (WHERE model = 'boosted_trees') AS bt
    FROM scored WHERE split = 'val' GROUP BY transaction_id
    HAVING rf BETWEEN 0 AND 1 AND bt BETWEEN 0 AND 1
),
compared AS (
    SELECT p.transaction_id AS p_id, n.transaction_id AS n_id,
           (1 + sign(p.rf - n.rf)) / 2 AS rf, (1 + sign(p.bt - n.bt)) / 2 AS bt
    FROM side p JOIN side n ON p.y = 1 AND n.y = 0
),
placed AS (
    SELECT 1 AS y, avg(rf) AS rf, avg(bt) AS bt FROM compared GROUP BY p_id
    UNION ALL
    SELECT 0, avg(rf), avg(bt) FROM compared GROUP BY n_id
),
totals AS (
    SELECT avg(rf) FILTER (WHERE y = 1) AS rf_auc, avg(bt) FILTER (WHERE y = 1) AS bt_auc,
           sqrt(var_samp(bt - rf) FILTER (WHERE y = 1) / count(*) FILTER (WHERE y = 1)
                + var_samp(bt - rf) FILTER (WHERE y = 0) / count(*) FILTER (WHERE y = 0))
               AS standard_error
    FROM placed
)
SELECT (SELECT count(*) FROM side) AS rows, (SELECT count(*) FROM side WHERE y = 1) AS positives,
       rf_auc, bt_auc, bt_auc - rf_auc AS lead, standard_error,
       CASE WHEN standard_error > 0 THEN (bt_auc - rf_auc) / standard_error END AS z
FROM totals"""


def _labelled_snapshot(moment: str) -> str:
    """The labelled clean table from the lines landed by ``moment``."""
    return (LABELLED_CTE + """
SELECT transaction_id, customer_id, datetime, product, category, device_type, delivery_type,
       customer_login_type, state, transaction_result, amount_us, individual_price_us, quantity, target
FROM labelled""").replace("SELECT * FROM raw_transactions\n",
                          f"SELECT * FROM raw_transactions WHERE ingested_at <= TIMESTAMP '{moment}'\n")


_COMPARED = ["customer_id", "datetime", "product", "category", "device_type", "delivery_type",
             "customer_login_type", "state", "transaction_result", "amount_us", "individual_price_us",
             "quantity", "target"]

TRAINING_SET_DIFF_SQL = f"""WITH
earlier AS ({_labelled_snapshot('2024-06-30 23:59:59')}),
later AS ({_labelled_snapshot('2024-12-31 23:59:59')}),
sides AS (
    SELECT coalesce(b.transaction_id, a.transaction_id) AS transaction_id,
           CASE WHEN b.transaction_id IS NULL THEN 'added'
                WHEN a.transaction_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           [c for c in [{", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in _COMPARED)}]
            if c IS NOT NULL] AS differing,
           b.target AS target_before, a.target AS target_after
    FROM earlier b FULL JOIN later a ON a.transaction_id = b.transaction_id
)
SELECT transaction_id, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns,
       target_before, target_after
FROM sides WHERE len(differing) > 0"""
