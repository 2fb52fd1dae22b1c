"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant is a self-contained query over views named after the input
tables (``click_log``, ``user_profile``, ``user_flag``, ``model_scores``,
``feature_scores``). They are written the plain way -- windows over raw rows,
exact distinct counts, full sorts -- so they check the Spark jobs by an
independent route. Doubles are rounded to six decimals; the jobs return them in full.
"""

# ASCII white space trimmed from text fields: space, tab, LF, CR, FF, VT.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

# Valid clicks of January 2026 with derived columns.
CLICKS = f"""
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(occ_tim, {_WS}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(trim(occ_tim, {_WS}), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM click_log
),
clicks AS (
  SELECT usrid, evt_lbl, tch_typ, recv_ts, ts,
         epoch(ts)::BIGINT AS sec,
         (date_diff('day', DATE '2026-01-01', CAST(ts AS DATE)) + 1)::INTEGER AS day,
         NULLIF(string_split(trim(evt_lbl, {_WS}), '-')[1], '') AS l1,
         NULLIF(string_split(trim(evt_lbl, {_WS}), '-')[2], '') AS l2,
         NULLIF(string_split(trim(evt_lbl, {_WS}), '-')[3], '') AS l3
  FROM parsed
  WHERE ts >= TIMESTAMP '2026-01-01 00:00:00' AND ts < TIMESTAMP '2026-02-01 00:00:00'
)"""

LABELS = """
labels AS (
  SELECT usrid, min(flag)::INTEGER AS flag FROM user_flag GROUP BY usrid
  HAVING min(flag) = max(flag) AND min(flag) IN (0, 1) AND count(*) = count(flag)
)"""

DAY_STATS = """
per_day AS (SELECT usrid, day, count(*) AS clicks FROM clicks GROUP BY usrid, day),
day_rows AS (SELECT *, lead(day) OVER (PARTITION BY usrid ORDER BY day) - day AS gap FROM per_day),
day_stats AS (
  SELECT usrid,
         min(clicks) AS daily_min, avg(clicks) AS daily_mean, max(clicks) AS daily_max,
         quantile_cont(clicks, 0.5)::DOUBLE AS daily_median, coalesce(stddev_samp(clicks), 0) AS daily_std,
         avg(day) AS active_day_mean, stddev_samp(day) AS active_day_std,
         (32 - max(day))::INTEGER AS recency_days,
         (CASE WHEN count(*) = 1 THEN max(day) ELSE floor((max(day) - min(day)) / (count(*) - 1)) END)::INTEGER AS active_interval,
         avg(gap) AS day_gap_mean, stddev_samp(gap) AS day_gap_std,
         min(gap)::INTEGER AS day_gap_min, max(gap)::INTEGER AS day_gap_max
  FROM day_rows GROUP BY usrid
)"""

SEC_STATS = """
sec_rows AS (SELECT usrid, lead(sec) OVER (PARTITION BY usrid ORDER BY sec) - sec AS gap FROM clicks),
sec_stats AS (
  SELECT usrid, avg(gap) AS sec_gap_mean, stddev_samp(gap) AS sec_gap_std,
         min(gap)::BIGINT AS sec_gap_min, max(gap)::BIGINT AS sec_gap_max
  FROM sec_rows GROUP BY usrid
)"""

BEHAVIOR_OTHER = """
other AS (
  SELECT usrid, count(l1) AS event_count, count(DISTINCT l1) AS l1_distinct, count(DISTINCT l2) AS l2_distinct,
         avg(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END) AS weekend_share,
         avg(CASE WHEN isodow(ts) = 3 THEN 1 ELSE 0 END) AS wednesday_share,
         avg(CASE WHEN day >= 30 THEN 1 ELSE 0 END) AS recent_share
  FROM clicks GROUP BY usrid
)"""

BEHAVIOR_SELECT = """
SELECT usrid, event_count, l1_distinct, l2_distinct, round(active_day_mean, 6) AS active_day_mean,
       round(active_day_std, 6) AS active_day_std, recency_days, daily_min, round(daily_mean, 6) AS daily_mean,
       daily_max, round(daily_median, 6) AS daily_median, round(daily_std, 6) AS daily_std,
       round(weekend_share, 6) AS weekend_share, round(wednesday_share, 6) AS wednesday_share,
       round(recent_share, 6) AS recent_share, active_interval, round(day_gap_mean, 6) AS day_gap_mean,
       round(day_gap_std, 6) AS day_gap_std, day_gap_min, day_gap_max, round(sec_gap_mean, 6) AS sec_gap_mean,
       round(sec_gap_std, 6) AS sec_gap_std, sec_gap_min, sec_gap_max
FROM other JOIN day_stats USING (usrid) JOIN sec_stats USING (usrid)
"""

USER_BEHAVIOR_FEATURES = f"""
WITH {CLICKS}, {DAY_STATS}, {SEC_STATS}, {BEHAVIOR_OTHER}
{BEHAVIOR_SELECT}"""

DAILY_COUNTS = f"""
WITH {CLICKS}
SELECT usrid, day, count(*) AS clicks FROM clicks GROUP BY usrid, day
"""

DAILY_CLICK_STATS = f"""
WITH {CLICKS}, {DAY_STATS}
SELECT usrid, daily_min, round(daily_mean, 6) AS daily_mean, daily_max, round(daily_median, 6) AS daily_median,
       round(daily_std, 6) AS daily_std
FROM day_stats
"""

CALENDAR_SHARES = f"""
WITH {CLICKS}
SELECT usrid, round(avg(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END), 6) AS weekend_share,
       round(avg(CASE WHEN day IN (7, 14, 21, 28) THEN 1 ELSE 0 END), 6) AS wednesday_share,
       round(avg(CASE WHEN day >= 30 THEN 1 ELSE 0 END), 6) AS recent_share
FROM clicks GROUP BY usrid
"""

MODULE_COUNTS = f"""
WITH {CLICKS}
SELECT usrid, l1, count(*) AS clicks FROM clicks WHERE l1 IS NOT NULL GROUP BY usrid, l1
"""

DISTINCT_MODULES = f"""
WITH {CLICKS}
SELECT usrid, count(l1) AS event_count, count(DISTINCT l1) AS l1_distinct, count(DISTINCT l2) AS l2_distinct
FROM clicks GROUP BY usrid
"""

ACTIVE_DAY_STATS = f"""
WITH {CLICKS}, {DAY_STATS}
SELECT usrid, round(active_day_mean, 6) AS active_day_mean, round(active_day_std, 6) AS active_day_std,
       recency_days, active_interval
FROM day_stats
"""

DAY_GAP_STATS = f"""
WITH {CLICKS}, {DAY_STATS}
SELECT usrid, round(day_gap_mean, 6) AS day_gap_mean, round(day_gap_std, 6) AS day_gap_std, day_gap_min, day_gap_max
FROM day_stats
"""

CLICK_GAP_STATS = f"""
WITH {CLICKS}, {SEC_STATS}
SELECT usrid, round(sec_gap_mean, 6) AS sec_gap_mean, round(sec_gap_std, 6) AS sec_gap_std, sec_gap_min, sec_gap_max
FROM sec_stats
"""

CLICKS_WITH_USER_TOTAL = f"""
WITH {CLICKS}
SELECT usrid, evt_lbl, ts AS occ_tim, tch_typ, count(*) OVER (PARTITION BY usrid) AS user_clicks FROM clicks
"""

INTERVAL_OVERDUE = f"""
WITH {CLICKS}, {DAY_STATS}
SELECT usrid, (recency_days - active_interval)::INTEGER AS overdue_days FROM day_stats
"""

HOUR_BUCKET_SHARES = f"""
WITH {CLICKS}
SELECT usrid,
  round(avg(CASE WHEN hour(ts) BETWEEN 8 AND 11 THEN 1 ELSE 0 END), 6) AS click_hours_01,
  round(avg(CASE WHEN hour(ts) BETWEEN 12 AND 15 THEN 1 ELSE 0 END), 6) AS click_hours_02,
  round(avg(CASE WHEN hour(ts) BETWEEN 16 AND 19 THEN 1 ELSE 0 END), 6) AS click_hours_03,
  round(avg(CASE WHEN hour(ts) BETWEEN 20 AND 23 THEN 1 ELSE 0 END), 6) AS click_hours_04,
  round(avg(CASE WHEN hour(ts) BETWEEN 4 AND 7 THEN 1 ELSE 0 END), 6) AS click_hours_05,
  round(avg(CASE WHEN hour(ts) BETWEEN 0 AND 3 THEN 1 ELSE 0 END), 6) AS click_hours_06
FROM clicks GROUP BY usrid
"""

DISTINCT_MODULE_DAILY_STATS = f"""
WITH {CLICKS},
per_day AS (SELECT usrid, day, count(DISTINCT l1) AS a, count(DISTINCT l2) AS b FROM clicks GROUP BY usrid, day)
SELECT usrid, round(avg(a), 6) AS l1_day_mean, max(a) AS l1_day_max, round(avg(b), 6) AS l2_day_mean, max(b) AS l2_day_max
FROM per_day GROUP BY usrid
"""

MODULE_SHARES = f"""
WITH {CLICKS},
c AS (SELECT usrid, l1, count(*) AS n FROM clicks WHERE l1 IS NOT NULL GROUP BY usrid, l1)
SELECT usrid, l1, round(n / sum(n) OVER (PARTITION BY usrid), 6) AS share FROM c
"""

PATH_COUNTS = f"""
WITH {CLICKS}
SELECT usrid, l1, l2, l3, count(*) AS clicks FROM clicks
WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL GROUP BY usrid, l1, l2, l3
"""

HOURLY_COUNT_STATS = f"""
WITH {CLICKS},
h AS (SELECT usrid, date_trunc('hour', ts) AS hr, count(*) AS n FROM clicks GROUP BY usrid, hr)
SELECT usrid, count(*) AS active_hours, min(n) AS hour_min, round(avg(n), 6) AS hour_mean, max(n) AS hour_max,
       sum(n)::BIGINT AS clicks
FROM h GROUP BY usrid
"""

MODULE_DAILY_STATS = f"""
WITH {CLICKS},
d AS (SELECT usrid, l1, day, count(*) AS n FROM clicks WHERE l1 IS NOT NULL GROUP BY usrid, l1, day)
SELECT usrid, l1, count(*) AS days, min(n) AS day_min, round(avg(n), 6) AS day_mean, max(n) AS day_max,
       round(stddev_samp(n), 6) AS day_std
FROM d GROUP BY usrid, l1
"""

LONGEST_STREAK = f"""
WITH {CLICKS},
d AS (SELECT DISTINCT usrid, day FROM clicks),
i AS (SELECT usrid, day - row_number() OVER (PARTITION BY usrid ORDER BY day) AS island FROM d),
r AS (SELECT usrid, island, count(*) AS len FROM i GROUP BY usrid, island)
SELECT usrid, max(len)::INTEGER AS longest_streak, round(max(len) / sum(len), 6) AS streak_ratio FROM r GROUP BY usrid
"""

TOP_MODULES = f"""
WITH {CLICKS},
users AS (SELECT DISTINCT usrid FROM clicks),
c AS (SELECT usrid, l1, count(*) AS n FROM clicks WHERE l1 IS NOT NULL GROUP BY usrid, l1),
r AS (SELECT usrid, l1, row_number() OVER (PARTITION BY usrid ORDER BY n DESC, l1) AS rk FROM c)
SELECT u.usrid, max(CASE WHEN rk = 1 THEN l1 END) AS top1_l1, max(CASE WHEN rk = 2 THEN l1 END) AS top2_l1
FROM users u LEFT JOIN r ON u.usrid = r.usrid GROUP BY u.usrid
"""

MODULE_PATH_TOP_PATHS = f"""
WITH {CLICKS},
users AS (SELECT DISTINCT usrid FROM clicks),
c AS (SELECT usrid, l1 || '-' || l2 || '-' || l3 AS path, count(*) AS n FROM clicks
      WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL GROUP BY usrid, path),
r AS (SELECT usrid, path, row_number() OVER (PARTITION BY usrid ORDER BY n DESC, path) AS rk FROM c)
SELECT u.usrid, max(CASE WHEN rk = 1 THEN path END) AS top1_path, max(CASE WHEN rk = 2 THEN path END) AS top2_path,
       max(CASE WHEN rk = 3 THEN path END) AS top3_path
FROM users u LEFT JOIN r ON u.usrid = r.usrid GROUP BY u.usrid
"""

SESSION_STATS = f"""
WITH {CLICKS},
s AS (SELECT usrid, sec, count(*) AS k FROM clicks GROUP BY usrid, sec),
f AS (SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY usrid ORDER BY sec) <= 1800 THEN 0 ELSE 1 END AS new
      FROM s),
n AS (SELECT *, sum(new) OVER (PARTITION BY usrid ORDER BY sec ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS sid FROM f),
v AS (SELECT usrid, sid, max(sec) - min(sec) AS len, sum(k) AS clicks FROM n GROUP BY usrid, sid)
SELECT usrid, count(*)::INTEGER AS sessions, round(avg(len), 6) AS session_seconds_mean,
       max(len) AS session_seconds_max, round(avg(clicks), 6) AS clicks_per_session
FROM v GROUP BY usrid
"""

MODULE_TRANSITION_COUNTS = f"""
WITH {CLICKS},
c AS (SELECT usrid, sec, trim(evt_lbl, {_WS}) AS path, l1 FROM clicks WHERE l1 IS NOT NULL),
o AS (SELECT usrid, l1, lag(l1) OVER (PARTITION BY usrid ORDER BY sec, path) AS prev FROM c)
SELECT usrid, prev AS from_l1, l1 AS to_l1, count(*) AS transitions FROM o WHERE prev IS NOT NULL
GROUP BY usrid, prev, l1
"""

TOUCH_TYPE_SHARES = f"""
WITH {CLICKS},
c AS (SELECT usrid, tch_typ, count(*) AS clicks FROM clicks GROUP BY usrid, tch_typ)
SELECT usrid, tch_typ, clicks, round(clicks / sum(clicks) OVER (PARTITION BY usrid), 6) AS click_share FROM c
"""

RECENCY_BINS = f"""
WITH {CLICKS},
users AS (SELECT DISTINCT usrid FROM user_profile),
rec AS (SELECT usrid, 32 - max(day) AS r FROM clicks GROUP BY usrid)
SELECT u.usrid,
  (CASE WHEN r < 7 THEN 1 ELSE 0 END)::INTEGER AS d_recency_days_1,
  (CASE WHEN r >= 7 AND r < 14 THEN 1 ELSE 0 END)::INTEGER AS d_recency_days_2,
  (CASE WHEN r >= 14 AND r < 21 THEN 1 ELSE 0 END)::INTEGER AS d_recency_days_3,
  (CASE WHEN r >= 21 THEN 1 ELSE 0 END)::INTEGER AS d_recency_days_4
FROM users u LEFT JOIN rec USING (usrid)
"""

LOG_CLICK_COUNTS = f"""
WITH {CLICKS}
SELECT usrid, round(CASE WHEN count(l1) > 0 THEN ln(count(l1)) END, 6) AS log_event_count FROM clicks GROUP BY usrid
"""

CLEAN_CLICK_LOG = f"""
WITH {CLICKS.split('clicks AS')[0].rstrip().rstrip(',')}
SELECT usrid, evt_lbl,
       NULLIF(string_split(trim(evt_lbl, {_WS}), '-')[1], '') AS s1,
       NULLIF(string_split(trim(evt_lbl, {_WS}), '-')[2], '') AS s2,
       NULLIF(string_split(trim(evt_lbl, {_WS}), '-')[3], '') AS s3,
       (date_diff('day', DATE '2026-01-01', CAST(ts AS DATE)) + 1)::INTEGER AS day,
       (CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
       (CASE WHEN isodow(ts) = 3 THEN 1 ELSE 0 END)::INTEGER AS is_wednesday,
       ts AS occ_tim, tch_typ
FROM parsed WHERE ts IS NOT NULL
"""

CLICK_LOG_QUALITY = f"""
WITH {CLICKS.split('clicks AS')[0].rstrip().rstrip(',')},
r AS (
  SELECT CASE
    WHEN coalesce(trim(occ_tim, {_WS}), '') = '' THEN 'time_missing'
    WHEN ts IS NULL THEN 'time_invalid'
    WHEN ts < TIMESTAMP '2026-01-01 00:00:00' THEN 'before_period'
    WHEN ts >= TIMESTAMP '2026-02-01 00:00:00' THEN 'after_period'
    WHEN coalesce(trim(evt_lbl, {_WS}), '') = '' THEN 'path_missing'
    WHEN len(string_split(trim(evt_lbl, {_WS}), '-')) < 3
      OR list_contains(string_split(trim(evt_lbl, {_WS}), '-')[1:3], '') THEN 'path_short'
    WHEN len(string_split(trim(evt_lbl, {_WS}), '-')) > 3 THEN 'path_long'
    ELSE 'ok' END AS reason
  FROM parsed
)
SELECT reason, count(*) AS rows FROM r GROUP BY reason
"""

PROFILES = """
profiles AS (SELECT DISTINCT ON (usrid) * FROM user_profile ORDER BY usrid)"""

TRAINING = f"""
{LABELS},
training AS (SELECT l.usrid, l.flag FROM labels l WHERE l.usrid IN (SELECT usrid FROM user_profile))"""

LATEST = """
latest AS (
  SELECT usrid, model, rst, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY usrid, model
                                 ORDER BY scored_at DESC, rst DESC NULLS LAST) AS rk
    FROM model_scores) WHERE rk = 1
)"""

INGEST_LABELS = f"""
WITH {LABELS}
SELECT usrid, flag FROM labels
"""

INGEST_PROFILES = """
WITH d AS (SELECT DISTINCT * FROM user_profile),
ok AS (SELECT usrid FROM d GROUP BY usrid HAVING count(*) = 1)
SELECT d.* FROM d JOIN ok USING (usrid)
"""

PROFILE_QUARANTINE = """
WITH d AS (SELECT DISTINCT * FROM user_profile),
bad AS (SELECT usrid FROM d GROUP BY usrid HAVING count(*) > 1)
SELECT p.usrid, count(*) AS rows FROM user_profile p JOIN bad b ON p.usrid IS NOT DISTINCT FROM b.usrid
GROUP BY p.usrid
"""

LABEL_QUARANTINE = """
WITH g AS (SELECT usrid, min(flag) AS lo, max(flag) AS hi, count(*) AS rows, count(flag) AS flags
           FROM user_flag GROUP BY usrid)
SELECT usrid, rows,
       CASE WHEN flags < rows THEN 'flag_missing'
            WHEN lo NOT IN (0, 1) OR hi NOT IN (0, 1) THEN 'flag_invalid'
            ELSE 'both_labels' END AS reason
FROM g WHERE NOT coalesce(lo = hi AND lo IN (0, 1) AND rows = flags, false)
"""

CLICK_LOG_QUARANTINE = f"""
WITH {CLICKS.split('clicks AS')[0].rstrip().rstrip(',')}
SELECT usrid, evt_lbl, occ_tim, tch_typ, recv_ts,
       CASE WHEN coalesce(trim(occ_tim, {_WS}), '') = '' THEN 'time_missing' ELSE 'time_invalid' END AS reason
FROM parsed WHERE ts IS NULL
"""

LATEST_MODEL_SCORES = f"""
WITH {LATEST}
SELECT * FROM latest
"""

ORPHAN_KEYS = """
WITH p AS (SELECT DISTINCT usrid FROM user_profile),
s AS (
  SELECT 'click_log' AS source, usrid FROM click_log
  UNION ALL SELECT 'user_flag', usrid FROM user_flag
  UNION ALL SELECT 'model_scores', usrid FROM model_scores
),
names AS (SELECT * FROM (VALUES ('click_log'), ('user_flag'), ('model_scores')) t(source))
SELECT n.source, count(s.usrid) AS orphan_rows, count(DISTINCT s.usrid) AS orphan_users
FROM names n LEFT JOIN (SELECT * FROM s WHERE usrid NOT IN (SELECT usrid FROM p)) s USING (source)
GROUP BY n.source
"""

CATEGORY_LABEL_RATES = f"""
WITH {PROFILES}, {TRAINING},
u AS (SELECT p.v2, p.v4, p.v5, t.flag FROM profiles p JOIN training t USING (usrid)),
l AS (SELECT 'v2' AS column_name, v2 AS value, flag FROM u UNION ALL
      SELECT 'v4', v4, flag FROM u UNION ALL SELECT 'v5', v5, flag FROM u)
SELECT column_name, value, count(*) AS users, count(*) FILTER (WHERE flag = 1) AS positives,
       round(count(*) FILTER (WHERE flag = 1) / count(*), 6) AS positive_rate
FROM l GROUP BY column_name, value
"""

RECENCY_CONVERSION = f"""
WITH {CLICKS}, {TRAINING},
rec AS (SELECT usrid, 32 - max(day) AS r FROM clicks GROUP BY usrid),
b AS (SELECT t.flag, CASE WHEN r IS NULL THEN 0 WHEN r < 7 THEN 1 WHEN r < 14 THEN 2 WHEN r < 21 THEN 3 ELSE 4 END AS bin
      FROM training t LEFT JOIN rec USING (usrid))
SELECT bin::INTEGER AS bin, count(*) AS users, count(*) FILTER (WHERE flag = 1) AS positives,
       round(count(*) FILTER (WHERE flag = 1) / count(*), 6) AS positive_rate
FROM b GROUP BY bin
"""

MODULE_CONVERSION = f"""
WITH {CLICKS}, {LABELS},
p AS (SELECT DISTINCT usrid, l1 FROM clicks WHERE l1 IS NOT NULL)
SELECT l1, count(*) AS users, count(*) FILTER (WHERE flag = 1) AS positives,
       round(count(*) FILTER (WHERE flag = 1) / count(*), 6) AS positive_rate
FROM p JOIN labels USING (usrid) GROUP BY l1
"""

ACTIVE_USERS_ONLY = f"""
WITH {CLICKS}, {TRAINING}
SELECT usrid, flag FROM training WHERE usrid IN (SELECT usrid FROM clicks)
"""

DOWNSAMPLE_NEGATIVES = f"""
WITH {TRAINING},
neg AS (SELECT usrid, flag, row_number() OVER (ORDER BY ('0x' || substr(md5('2018:' || usrid), 1, 8))::BIGINT, usrid) AS p,
               count(*) OVER () AS n
        FROM training WHERE flag = 0)
SELECT usrid, flag FROM training WHERE flag = 1
UNION ALL
SELECT usrid, flag FROM neg WHERE p <= floor((n * 6 + 5) / 10)
"""

HOLDOUT_SPLIT = f"""
WITH {TRAINING},
r AS (SELECT usrid, flag, row_number() OVER (ORDER BY ('0x' || substr(md5('100:' || usrid), 1, 8))::BIGINT, usrid) AS p,
             count(*) OVER () AS n FROM training)
SELECT usrid, flag, CASE WHEN p <= floor((n * 2 + 5) / 10) THEN 'valid' ELSE 'train' END AS split FROM r
"""

ASSIGN_FOLDS = f"""
WITH {TRAINING},
r AS (SELECT usrid, flag, row_number() OVER (ORDER BY usrid) AS p, count(*) OVER () AS n FROM training),
q AS (SELECT *, n // 5 AS q, n % 5 AS m FROM r)
SELECT usrid, flag,
       (CASE WHEN p <= m * (q + 1) THEN (p - 1) // (q + 1) + 1
             ELSE m + (p - 1 - m * (q + 1)) // q + 1 END)::INTEGER AS fold
FROM q
"""

CLASS_WEIGHTS = f"""
WITH {TRAINING},
c AS (SELECT flag, count(*) AS users FROM training GROUP BY flag)
SELECT flag::INTEGER AS flag, users, round(max(users) OVER () / users, 6) AS weight FROM c
"""

PAIRS = f"""
{LATEST}, {LABELS},
pairs AS (SELECT s.usrid, s.model, s.rst, l.flag FROM latest s JOIN labels l USING (usrid) WHERE s.rst IS NOT NULL)"""

SCORE_AUC = f"""
WITH {PAIRS},
pn AS (SELECT p.model, p.rst AS sp, n.rst AS sn FROM pairs p JOIN pairs n ON p.model = n.model AND p.flag = 1 AND n.flag = 0),
u AS (SELECT model, sum(CASE WHEN sp > sn THEN 1.0 WHEN sp = sn THEN 0.5 ELSE 0 END) AS u, count(*) AS npairs FROM pn GROUP BY model),
c AS (SELECT model, count(*) AS users, count(*) FILTER (WHERE flag = 1) AS positives FROM pairs GROUP BY model)
SELECT c.model, c.users, c.positives, round(CASE WHEN u.npairs > 0 THEN u.u / u.npairs END, 6) AS auc
FROM c LEFT JOIN u USING (model)
"""

SCORE_RMSE = f"""
WITH {PAIRS}
SELECT model, count(*) AS users, round(sqrt(avg((rst - flag) * (rst - flag))), 6) AS rmse FROM pairs GROUP BY model
"""

SCORE_CALIBRATION = f"""
WITH {PAIRS}
SELECT model, least(floor(rst * 10) + 1, 10)::INTEGER AS band, count(*) AS users, round(avg(rst), 6) AS mean_rst,
       round(avg(CASE WHEN flag = 1 THEN 1.0 ELSE 0.0 END), 6) AS positive_rate
FROM pairs GROUP BY model, band
"""

BLEND_MODEL_SCORES = f"""
WITH {LATEST}
SELECT usrid, round(avg(rst), 6) AS rst, count(*)::INTEGER AS models FROM latest WHERE rst IS NOT NULL GROUP BY usrid
"""

SCORE_LIFT_TABLE = f"""
WITH {LATEST}, {LABELS},
b AS (SELECT usrid, avg(rst) AS rst FROM latest WHERE rst IS NOT NULL GROUP BY usrid),
s AS (SELECT b.usrid, b.rst, l.flag, row_number() OVER (ORDER BY b.rst DESC, b.usrid) AS p, count(*) OVER () AS n
      FROM b JOIN labels l USING (usrid))
SELECT (floor(10 * (p - 1) / n) + 1)::INTEGER AS decile, count(*) AS users, count(*) FILTER (WHERE flag = 1) AS positives,
       round(count(*) FILTER (WHERE flag = 1) / count(*), 6) AS positive_rate, round(min(rst), 6) AS min_rst,
       round(max(rst), 6) AS max_rst
FROM s GROUP BY decile
"""

AUC_BY_SEGMENT = f"""
WITH {PAIRS}, {PROFILES},
seg AS (SELECT pairs.*, profiles.v2 FROM pairs LEFT JOIN profiles USING (usrid)),
pn AS (SELECT p.model, p.v2, p.rst AS sp, n.rst AS sn FROM seg p JOIN seg n
       ON p.model = n.model AND p.v2 IS NOT DISTINCT FROM n.v2 AND p.flag = 1 AND n.flag = 0),
u AS (SELECT model, v2, sum(CASE WHEN sp > sn THEN 1.0 WHEN sp = sn THEN 0.5 ELSE 0 END) / count(*) AS auc
      FROM pn GROUP BY model, v2),
c AS (SELECT model, v2, count(*) AS users FROM seg GROUP BY model, v2)
SELECT c.model, c.v2, c.users, round(u.auc, 6) AS auc
FROM c LEFT JOIN u ON c.model = u.model AND c.v2 IS NOT DISTINCT FROM u.v2
"""

LATE_CLICK_REPORT = f"""
WITH {CLICKS}
SELECT CAST(ts AS DATE) AS day, count(*) AS clicks,
       count(*) FILTER (WHERE recv_ts > ts + INTERVAL 24 HOUR) AS late_clicks,
       round(count(*) FILTER (WHERE recv_ts > ts + INTERVAL 24 HOUR) / count(*), 6) AS late_share
FROM clicks GROUP BY CAST(ts AS DATE)
"""

DAILY_ACTIVITY = f"""
WITH {CLICKS}
SELECT CAST(ts AS DATE) AS day, count(*) AS clicks, count(DISTINCT usrid) AS users,
       round(count(*) / count(DISTINCT usrid), 6) AS clicks_per_user, isodow(CAST(ts AS DATE)) >= 6 AS is_weekend
FROM clicks GROUP BY CAST(ts AS DATE)
"""

TOP_ACTIVE_USERS = f"""
WITH {CLICKS},
c AS (SELECT usrid, count(*) AS clicks FROM clicks GROUP BY usrid)
SELECT row_number() OVER (ORDER BY clicks DESC, usrid)::INTEGER AS position, usrid, clicks
FROM c ORDER BY clicks DESC, usrid LIMIT 100
"""

NUMERIC_LONG = """
nl AS (UNPIVOT (SELECT v1, v3, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22,
                       v23, v24, v25, v26, v27, v28, v29, v30 FROM user_profile)
       ON COLUMNS(*) INTO NAME column_name VALUE value)"""

DESCRIBE_PROFILE_NUMERIC = f"""
WITH {NUMERIC_LONG}
SELECT column_name, count(value) AS count, round(avg(value), 6) AS mean,
       round(CASE WHEN count(value) >= 2 THEN stddev_samp(value) END, 6) AS std, round(min(value), 6) AS min,
       round(quantile_cont(value, 0.25), 6) AS q25, round(quantile_cont(value, 0.5), 6) AS q50,
       round(quantile_cont(value, 0.75), 6) AS q75, round(max(value), 6) AS max
FROM nl GROUP BY column_name
"""

TEXT_LONG = """
tl AS (SELECT 'v2' AS column_name, v2 AS value FROM user_profile UNION ALL
       SELECT 'v4', v4 FROM user_profile UNION ALL SELECT 'v5', v5 FROM user_profile)"""

DESCRIBE_PROFILE_TEXT = f"""
WITH {TEXT_LONG},
c AS (SELECT column_name, value, count(*) AS n FROM tl WHERE value IS NOT NULL GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM c)
SELECT column_name, sum(n)::BIGINT AS count, count(*) AS unique, max(CASE WHEN rk = 1 THEN value END) AS top,
       max(CASE WHEN rk = 1 THEN n END) AS freq
FROM r GROUP BY column_name
"""

PROFILE_VALUE_COUNTS = f"""
WITH {TEXT_LONG}
SELECT column_name, value, count(*) AS rows FROM tl WHERE value IS NOT NULL GROUP BY column_name, value
"""

TRAIN_TEST_SHIFT = f"""
WITH {PROFILES}, {LABELS},
g AS (SELECT p.*, CASE WHEN l.flag IS NOT NULL THEN 'train'
                       WHEN p.usrid NOT IN (SELECT usrid FROM user_flag) THEN 'test' END AS grp
      FROM profiles p LEFT JOIN labels l USING (usrid)),
nl AS (UNPIVOT (SELECT grp, v1, v3, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22,
                       v23, v24, v25, v26, v27, v28, v29, v30 FROM g)
       ON COLUMNS(* EXCLUDE (grp)) INTO NAME column_name VALUE value),
a AS (SELECT column_name, avg(value) FILTER (WHERE grp = 'train') AS train_mean,
             avg(value) FILTER (WHERE grp = 'test') AS test_mean,
             var_samp(value) FILTER (WHERE grp = 'train') AS vtr, var_samp(value) FILTER (WHERE grp = 'test') AS vte
      FROM nl GROUP BY column_name)
SELECT column_name, round(train_mean, 6) AS train_mean, round(test_mean, 6) AS test_mean,
       round(CASE WHEN sqrt((vtr + vte) / 2) > 0 THEN (train_mean - test_mean) / sqrt((vtr + vte) / 2) END, 6) AS smd
FROM a
"""

PROFILE_RANK_FEATURES = f"""
WITH {PROFILES}
SELECT usrid,
{",".join(f"  CASE WHEN {c} IS NOT NULL THEN count({c}) OVER (ORDER BY {c} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS r{c}" for c in ["v1", "v3"] + [f"v{i}" for i in range(6, 31)])}
FROM profiles
"""

TOP_CORRELATED_FEATURES = f"""
WITH {PROFILES}, {TRAINING},
u AS (SELECT p.*, t.flag::DOUBLE AS y FROM profiles p JOIN training t USING (usrid)),
nl AS (UNPIVOT (SELECT y, v1, v3, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22,
                       v23, v24, v25, v26, v27, v28, v29, v30 FROM u)
       ON COLUMNS(* EXCLUDE (y)) INTO NAME column_name VALUE value),
a AS (SELECT column_name, CASE WHEN count(*) >= 2 AND stddev_samp(value) > 0 AND stddev_samp(y) > 0
                              THEN covar_samp(value, y) / (stddev_samp(value) * stddev_samp(y)) END AS corr
      FROM nl GROUP BY column_name)
SELECT column_name, round(corr, 6) AS corr,
       row_number() OVER (ORDER BY corr IS NULL, abs(corr) DESC, column_name)::INTEGER AS rank
FROM a
"""

KEEP_TOP_FEATURES = """
SELECT position::INTEGER AS position, feature_name, score FROM (
  SELECT row_number() OVER (ORDER BY score DESC, feature_name) AS position, feature_name, score FROM feature_scores)
WHERE position <= 30
"""

DROP_WEAK_FEATURES = """
SELECT position::INTEGER AS position, feature_name, score FROM (
  SELECT row_number() OVER (ORDER BY score ASC, feature_name) AS position, feature_name, score FROM feature_scores)
WHERE position <= 20
"""

EXTEND_BASE_FEATURES = """
WITH base AS (SELECT * FROM (VALUES ('v1', 1), ('v6', 2), ('v7', 3), ('v8', 4), ('v9', 5), ('v10', 6), ('v11', 7),
  ('v12', 8), ('v13', 9), ('v14', 10), ('v15', 11), ('v16', 12), ('v17', 13), ('v18', 14), ('v19', 15), ('v20', 16),
  ('v21', 17), ('v22', 18), ('v23', 19), ('v24', 20), ('v25', 21), ('v26', 22), ('v27', 23), ('v28', 24),
  ('v29', 25), ('v30', 26)) t(feature_name, position)),
top AS (SELECT feature_name, row_number() OVER (ORDER BY score DESC, feature_name) AS r FROM feature_scores),
added AS (SELECT feature_name, row_number() OVER (ORDER BY r) + 26 AS position FROM top
          WHERE r <= 100 AND feature_name NOT IN (SELECT feature_name FROM base))
SELECT position::INTEGER AS position, feature_name, 'base' AS source FROM base
UNION ALL SELECT position::INTEGER, feature_name, 'added' FROM added
"""

MODEL_INPUT = f"""
WITH {CLICKS}, {DAY_STATS}, {SEC_STATS}, {BEHAVIOR_OTHER},
beh AS ({BEHAVIOR_SELECT}), {PROFILES.strip()}, {LABELS.strip()}
SELECT p.usrid, {", ".join(f"p.v{i}" for i in range(1, 31))},
       b.* EXCLUDE (usrid), l.flag
FROM profiles p LEFT JOIN beh b USING (usrid) LEFT JOIN labels l USING (usrid)
"""

WEEKLY_ACTIVITY_TREND = f"""
WITH {CLICKS},
w AS (SELECT usrid,
        count(*) FILTER (WHERE day BETWEEN 1 AND 7) AS week1_clicks,
        count(*) FILTER (WHERE day BETWEEN 8 AND 14) AS week2_clicks,
        count(*) FILTER (WHERE day BETWEEN 15 AND 21) AS week3_clicks,
        count(*) FILTER (WHERE day BETWEEN 22 AND 28) AS week4_clicks,
        count(*) FILTER (WHERE day BETWEEN 29 AND 35) AS week5_clicks
      FROM clicks GROUP BY usrid),
l AS (SELECT usrid, 1 AS x, week1_clicks / 7.0 AS y FROM w UNION ALL SELECT usrid, 2, week2_clicks / 7.0 FROM w UNION ALL
      SELECT usrid, 3, week3_clicks / 7.0 FROM w UNION ALL SELECT usrid, 4, week4_clicks / 7.0 FROM w UNION ALL
      SELECT usrid, 5, week5_clicks / 3.0 FROM w),
s AS (SELECT usrid, regr_slope(y, x) AS slope FROM l GROUP BY usrid)
SELECT w.*, round(s.slope, 6) AS weekly_slope FROM w JOIN s USING (usrid)
"""

DAILY_RETENTION = f"""
WITH {CLICKS},
d AS (SELECT DISTINCT usrid, CAST(ts AS DATE) AS d FROM clicks),
f AS (SELECT usrid, min(d) AS cohort_day FROM d GROUP BY usrid),
c AS (SELECT cohort_day, count(*) AS users FROM f GROUP BY cohort_day),
a AS (SELECT cohort_day, date_diff('day', cohort_day, d) AS days_later, count(*) AS active_users FROM d JOIN f USING (usrid) GROUP BY ALL),
g AS (SELECT cohort_day, users, unnest(range(0, date_diff('day', cohort_day, DATE '2026-01-31') + 1))::INTEGER AS days_later FROM c)
SELECT g.cohort_day, g.days_later, g.users, coalesce(a.active_users, 0) AS active_users, coalesce(a.active_users, 0) / g.users AS retention
FROM g LEFT JOIN a ON a.cohort_day = g.cohort_day AND a.days_later = g.days_later
"""

MODEL_AUC_DIFFERENCE = f"""
WITH {PAIRS},
u AS (SELECT usrid, flag, max(rst) FILTER (WHERE model = 'gbt_a') AS a, max(rst) FILTER (WHERE model = 'gbt_b') AS b FROM pairs GROUP BY ALL),
s AS (SELECT * FROM u WHERE a IS NOT NULL AND b IS NOT NULL),
p AS (SELECT x.usrid, x.flag,
             avg(CASE WHEN (x.a - y.a) * (x.flag - y.flag) > 0 THEN 1 WHEN x.a = y.a THEN 0.5 ELSE 0 END) AS pa,
             avg(CASE WHEN (x.b - y.b) * (x.flag - y.flag) > 0 THEN 1 WHEN x.b = y.b THEN 0.5 ELSE 0 END) AS pb
      FROM s x JOIN s y ON x.flag <> y.flag GROUP BY ALL),
t AS (SELECT count(*) FILTER (WHERE flag = 1) AS positives, count(*) FILTER (WHERE flag = 0) AS negatives FROM s),
r AS (SELECT avg(pa) FILTER (WHERE flag = 1) AS auc_a, avg(pb) FILTER (WHERE flag = 1) AS auc_b,
             var_samp(pb - pa) FILTER (WHERE flag = 1) AS vp, var_samp(pb - pa) FILTER (WHERE flag = 0) AS vn FROM p),
e AS (SELECT *, auc_b - auc_a AS auc_difference, sqrt(vp / positives + vn / negatives) AS std_error FROM t, r)
SELECT positives, negatives, auc_a, auc_b, auc_difference, std_error, auc_difference / nullif(std_error, 0) AS z FROM e
"""

FEATURE_INFORMATION_VALUE = f"""
WITH i AS ({MODEL_INPUT}), t AS (SELECT * EXCLUDE (usrid, v2, v4, v5, flag), flag FROM i WHERE flag IS NOT NULL),
n AS (FROM (SELECT flag, round(COLUMNS(* EXCLUDE (flag))::DOUBLE, 6) FROM t) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (flag))))),
b AS (SELECT column_name, flag, CASE WHEN x IS NOT NULL THEN ceil(10 * count(x) OVER (PARTITION BY column_name ORDER BY x)
                                                                   / count(x) OVER (PARTITION BY column_name))::VARCHAR END AS bin FROM n),
c AS (FROM (SELECT flag, v2, v4, v5 FROM i WHERE flag IS NOT NULL) UNPIVOT INCLUDE NULLS (bin FOR column_name IN (v2, v4, v5))),
g AS (SELECT column_name, bin, count(*) FILTER (WHERE flag = 1) AS p, count(*) FILTER (WHERE flag = 0) AS q
      FROM (SELECT column_name, flag, bin FROM b UNION ALL SELECT column_name, flag, bin FROM c) GROUP BY ALL),
s AS (SELECT *, sum(p) OVER (PARTITION BY column_name) AS pp, sum(q) OVER (PARTITION BY column_name) AS qq FROM g)
SELECT column_name, count(*)::INTEGER AS bins, sum((p / pp - q / qq) * ln(((p + 0.5) / pp) / ((q + 0.5) / qq))) AS information_value
FROM s GROUP BY column_name
"""

CROSS_FEATURE_SEARCH = f"""
WITH {PROFILES}, {TRAINING},
m AS (SELECT unnest(['v1', 'v3'] || list_transform(range(6, 31), lambda i: 'v' || i)) AS name, unnest(range(0, 27)) AS place),
n AS (UNPIVOT (SELECT usrid, flag, COLUMNS(p.* EXCLUDE (usrid, v2, v4, v5)) FROM profiles p JOIN training t USING (usrid))
      ON COLUMNS(* EXCLUDE (usrid, flag)) INTO NAME name VALUE x),
o AS (SELECT a.usrid, a.flag, a.name AS l, b.name AS r, a.x, b.x AS y FROM n a JOIN n b USING (usrid) JOIN m ON m.name = a.name
      JOIN m k ON k.name = b.name WHERE m.place < k.place),
c AS (SELECT l, r, flag, unnest(['sum', 'difference', 'product', 'ratio']) AS operation,
             unnest([x + y, x - y, x * y, CASE WHEN y <> 0 THEN x / y END]) AS v FROM o),
a AS (SELECT l AS left_name, r AS right_name, operation, count(v) AS users,
             CASE WHEN min(v) < max(v) AND min(flag) FILTER (WHERE v IS NOT NULL) < max(flag) FILTER (WHERE v IS NOT NULL) THEN corr(v, flag) END AS corr
      FROM c GROUP BY ALL)
SELECT left_name, right_name, operation, users, corr FROM a
"""
