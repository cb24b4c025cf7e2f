"""DuckDB SQL stating what the hashing, naive Bayes, metric and inbound jobs return.

Each constant is a complete query over views named after the raw tables. They
share building blocks written once below: the lenient label parse, the
tokenizer (lower-casing with dotted capital I and word-final sigma handled as
the JVM does, then a split at each of space, tab, line feed, vertical tab, form
feed and carriage return with trailing empty tokens dropped), and MurmurHash3
x86_32 with seed 42 over each token's UTF-8 bytes, computed in HUGEINT modulo
2^32. The tests compare every job with its query.
"""

from __future__ import annotations

M32 = 4294967296
WS = "[\\t\\n\\v\\f\\r ]"


def _rotl(v: str, r: int) -> str:
    return f"((({v}) * {2**r}) % {M32} + ({v}) // {2 ** (32 - r)})"


# Lenient integer parse of a written class label held in column t.
LABEL_OF_T = (
    "CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)') "
    "THEN TRY_CAST(regexp_extract(t, '^([+-]?)', 1) || CASE WHEN regexp_extract(t, '^[+-]?([0-9]*)', 1) = '' "
    "THEN '0' ELSE regexp_extract(t, '^[+-]?([0-9]*)', 1) END AS INTEGER) END"
)

TRIM_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

CORPUS = f"""corpus AS (
  SELECT msg_id, x AS text, label FROM (
    SELECT msg_id, x, {LABEL_OF_T} AS label
    FROM (SELECT msg_id, x, trim(y, {TRIM_CHARS}) AS t FROM sms_labelled)
  ) WHERE label IN (0, 1)
)"""


def _tokens(name: str, source: str, keys: str, text: str) -> str:
    """CTEs ``<name>`` with columns ``keys, pos, token`` (pos 0-based)."""
    lowered = (
        f"lower(regexp_replace(replace(coalesce({text}, ''), 'İ', 'i' || chr(775)), "
        "'(\\p{L}[\\p{Mn}''’]*)Σ([^\\p{L}]|$)', '\\1ς\\2', 'g'))"
    )
    return f"""{name}_low AS (
  SELECT {keys}, {lowered} AS t FROM {source}
), {name}_arr AS (
  SELECT {keys}, CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, '{WS}+$', '') = '' THEN []::VARCHAR[]
    ELSE string_split_regex(regexp_replace(t, '{WS}+$', ''), '{WS}') END AS tokens
  FROM {name}_low
), {name} AS (
  SELECT {keys}, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token FROM {name}_arr
)"""


def _hashes(token_source: str) -> str:
    """CTE ``token_hash(token, h)``: signed MurmurHash3 of every distinct token of ``token_source``."""
    return f"""mm_bytes AS (
  SELECT token, octet_length(encode(token)) AS n, hex(encode(token)) || '00000000' AS hx
  FROM (SELECT DISTINCT token FROM {token_source})
), mm_blocks AS (
  SELECT token, n, hx, unnest(range(0, n // 4 + 1)) AS i FROM mm_bytes
), mm_k0 AS (
  SELECT token, n, i,
    ('0x' || substr(hx, 8*i+7, 2) || substr(hx, 8*i+5, 2) || substr(hx, 8*i+3, 2) || substr(hx, 8*i+1, 2))::UBIGINT::HUGEINT AS k
  FROM mm_blocks
), mm_k1 AS (
  SELECT token, n, i, (k * 3432918353) % {M32} AS a FROM mm_k0
), mm_k2 AS (
  SELECT token, n, i, {_rotl('a', 15)} AS b FROM mm_k1
), mm_k3 AS (
  SELECT token, n, i, (b * 461845907) % {M32} AS mk FROM mm_k2
), mm_fold AS (
  SELECT token, n,
    list_reduce(list_prepend(42::HUGEINT, coalesce(list(mk ORDER BY i) FILTER (WHERE i < n // 4), []::HUGEINT[])),
                lambda h, k: ({_rotl('xor(h, k)', 13)} * 5 + 3864292196) % {M32}) AS h,
    max(mk) FILTER (WHERE i = n // 4) AS tail
  FROM mm_k3 GROUP BY token, n
), mm_f1 AS (
  SELECT token, xor(xor(h, tail), n::HUGEINT) AS h FROM mm_fold
), mm_f2 AS (
  SELECT token, (xor(h, h // 65536) * 2246822507) % {M32} AS h FROM mm_f1
), mm_f3 AS (
  SELECT token, (xor(h, h // 8192) * 3266489909) % {M32} AS h FROM mm_f2
), token_hash AS (
  SELECT token, CAST(CASE WHEN xor(h, h // 65536) >= 2147483648 THEN xor(h, h // 65536) - {M32}
                          ELSE xor(h, h // 65536) END AS BIGINT) AS h
  FROM mm_f3
)"""


def _bucket(h: str, width: str) -> str:
    return f"((({h}) % ({width})) + ({width})) % ({width})"


def _log_ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({num}) = 0 AND ({den}) = 0 THEN 'nan'::DOUBLE WHEN ({num}) = 0 THEN '-inf'::DOUBLE ELSE ln(({num}) / ({den})) END"


def _nb_model(name: str, train: str, tokens: str, width: int, smoothing: float) -> str:
    """CTEs ending in ``<name>(label, bucket, log_prior, log_likelihood)``.

    ``train`` has ``msg_id, label``; ``tokens`` is its token CTE (``msg_id, label, pos, token``);
    ``token_hash`` must be defined over those tokens.
    """
    a = float(smoothing)
    return f"""{name}_counts AS (
  SELECT t.label, {_bucket('h.h', str(width))} AS bucket, count(*) AS cnt
  FROM {tokens} t JOIN token_hash h USING (token) GROUP BY 1, 2
), {name}_classes AS (
  SELECT c.label, coalesce(r.rows, 0) AS rows, coalesce(k.tokens, 0) AS tokens
  FROM (VALUES (0), (1)) c(label)
  LEFT JOIN (SELECT label, count(*) AS rows FROM {train} GROUP BY label) r USING (label)
  LEFT JOIN (SELECT label, sum(cnt) AS tokens FROM {name}_counts GROUP BY label) k USING (label)
), {name} AS (
  SELECT c.label, b.bucket,
    {_log_ratio(f'c.rows + {a}', f'(SELECT sum(rows) FROM {name}_classes) + {2 * a}')} AS log_prior,
    {_log_ratio(f'coalesce(n.cnt, 0) + {a}', f'c.tokens + {a * width}')} AS log_likelihood
  FROM {name}_classes c CROSS JOIN (SELECT range::INTEGER AS bucket FROM range({width})) b
  LEFT JOIN {name}_counts n ON n.label = c.label AND n.bucket = b.bucket
)"""


def _nb_scores(name: str, rows: str, tokens: str, key: str, model: str, width: int) -> str:
    """CTE ``<name>(<key>, score_0, score_1, prediction)`` for every row of ``rows``; ``tokens`` is its token CTE."""
    return f"""{name}_sums AS (
  SELECT t.{key} AS k,
    sum(m0.log_likelihood) AS l0, sum(m1.log_likelihood) AS l1
  FROM {tokens} t JOIN token_hash h USING (token)
  JOIN {model} m0 ON m0.label = 0 AND m0.bucket = {_bucket('h.h', str(width))}
  JOIN {model} m1 ON m1.label = 1 AND m1.bucket = {_bucket('h.h', str(width))}
  GROUP BY t.{key}
), {name}_raw AS (
  SELECT r.{key},
    (SELECT max(log_prior) FROM {model} WHERE label = 0) + coalesce(s.l0, 0) AS score_0,
    (SELECT max(log_prior) FROM {model} WHERE label = 1) + coalesce(s.l1, 0) AS score_1
  FROM (SELECT DISTINCT {key} FROM {rows}) r LEFT JOIN {name}_sums s ON s.k = r.{key}
), {name} AS (
  SELECT {key}, score_0, score_1, CASE WHEN score_1 > score_0 THEN 1.0 ELSE 0.0 END AS prediction FROM {name}_raw
)"""


# ---- queries -----------------------------------------------------------------

_ALL_TOKENS = _tokens("all_tok", "sms_labelled", "msg_id", "x")

HASHING_TF = f"""WITH {_ALL_TOKENS}, {_hashes('all_tok')}
SELECT t.msg_id, CAST({_bucket('h.h', '1000')} AS INTEGER) AS bucket, count(*) AS tf
FROM all_tok t JOIN token_hash h USING (token) GROUP BY 1, 2"""

FEATURIZE_GRID_WIDTHS = f"""WITH {_ALL_TOKENS}, {_hashes('all_tok')}
SELECT CAST(w.f AS INTEGER) AS num_features, t.msg_id, CAST({_bucket('h.h', 'w.f')} AS INTEGER) AS bucket, count(*) AS tf
FROM all_tok t JOIN token_hash h USING (token) CROSS JOIN (VALUES (1000), (2500), (5000), (7500), (10000)) w(f)
GROUP BY 1, 2, 3"""

HASH_COLLISION_STATS = f"""WITH {CORPUS}, {_tokens('c_tok', 'corpus', 'msg_id', 'text')}, {_hashes('c_tok')},
per_bucket AS (
  SELECT w.f, {_bucket('h.h', 'w.f')} AS bucket, count(*) AS n
  FROM token_hash h CROSS JOIN (VALUES (1000), (2500), (5000), (7500), (10000)) w(f) GROUP BY 1, 2
)
SELECT CAST(f AS INTEGER) AS num_features, sum(n)::BIGINT AS distinct_tokens, count(*)::BIGINT AS used_buckets,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS colliding_buckets
FROM per_bucket GROUP BY f"""

TOKENIZE = f"""WITH {_ALL_TOKENS}
SELECT msg_id, pos, token FROM all_tok"""

TRAIN_NB = f"""WITH {CORPUS}, {_tokens('c_tok', 'corpus', 'msg_id, label', 'text')}, {_hashes('c_tok')},
{_nb_model('model', 'corpus', 'c_tok', 1000, 1.0)}
SELECT label, bucket, log_prior, log_likelihood FROM model"""

_HOLDOUT = f"""{CORPUS}, train_rows AS (SELECT * FROM corpus WHERE msg_id % 5 <> 0),
test_rows AS (SELECT * FROM corpus WHERE msg_id % 5 = 0),
{_tokens('tr_tok', 'train_rows', 'msg_id, label', 'text')},
{_tokens('te_tok', 'test_rows', 'msg_id', 'text')},
all_tokens AS (SELECT token FROM tr_tok UNION SELECT token FROM te_tok), {_hashes('all_tokens')},
{_nb_model('model', 'train_rows', 'tr_tok', 1000, 1.0)},
{_nb_scores('scored', 'test_rows', 'te_tok', 'msg_id', 'model', 1000)},
held AS (SELECT s.msg_id, t.label, s.score_0, s.score_1, s.prediction FROM scored s JOIN test_rows t USING (msg_id)),
counts AS (
  SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM held
)"""


def _f1(tp: str, fp: str, fn: str) -> str:
    return f"CASE WHEN 2 * {tp} + {fp} + {fn} = 0 THEN 0.0 ELSE 2.0 * {tp} / (2 * {tp} + {fp} + {fn}) END"


_WEIGHTED = f"((tn + fp) * {_f1('tn', 'fn', 'fp')} + (fn + tp) * {_f1('tp', 'fp', 'fn')}) / (tn + fp + fn + tp)"

PREDICT_NB = f"""WITH {_HOLDOUT}
SELECT msg_id, label, score_0, score_1, prediction FROM held"""

PREDICTION_PAIRS = f"""WITH {_HOLDOUT}
SELECT prediction, label FROM held"""

ACCURACY = f"""WITH {_HOLDOUT}
SELECT count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM held"""

F_MEASURE_BY_LABEL = f"""WITH {_HOLDOUT}
SELECT 1 AS metric_label, tp, fp, fn, {_f1('tp', 'fp', 'fn')} AS f1 FROM counts"""

WEIGHTED_F1 = f"""WITH {_HOLDOUT}
SELECT {_WEIGHTED} AS weighted_f1 FROM counts"""

CONFUSION_MATRIX = f"""WITH {_HOLDOUT}
SELECT 0 AS label, 0.0 AS prediction, tn AS rows FROM counts UNION ALL
SELECT 0, 1.0, fp FROM counts UNION ALL SELECT 1, 0.0, fn FROM counts UNION ALL SELECT 1, 1.0, tp FROM counts"""

_INBOUND_SCORED = f"""{CORPUS}, messages AS (
  SELECT DISTINCT msg_id, sender, received_at, logged_at, body AS text FROM sms_inbound
),
{_tokens('c_tok', 'corpus', 'msg_id, label', 'text')},
{_tokens('m_tok', 'messages', 'msg_id', 'text')},
all_tokens AS (SELECT token FROM c_tok UNION SELECT token FROM m_tok), {_hashes('all_tokens')},
{_nb_model('model', 'corpus', 'c_tok', 1000, 1.0)},
{_nb_scores('scores', 'messages', 'm_tok', 'msg_id', 'model', 1000)},
scored AS (
  SELECT m.msg_id, m.sender, m.received_at, m.logged_at, s.score_0, s.score_1, s.prediction
  FROM messages m JOIN scores s USING (msg_id)
)"""

SCORE_INBOUND_BATCH = f"""WITH {_INBOUND_SCORED}
SELECT msg_id, sender, received_at, score_0, score_1, prediction FROM scored"""

MERGE_INBOUND_SCORES = f"""WITH {_INBOUND_SCORED}
SELECT msg_id, score_0, score_1, prediction FROM scored"""

DAILY_SPAM_COUNTS = f"""WITH {_INBOUND_SCORED}
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE prediction = 1.0) AS predicted_spam
FROM scored GROUP BY 1"""

SENDER_SPAM_SHARE = f"""WITH {_INBOUND_SCORED}
SELECT sender, count(*) AS messages, count(*) FILTER (WHERE prediction = 1.0) AS predicted_spam,
       (count(*) FILTER (WHERE prediction = 1.0)) / count(*) AS spam_share
FROM scored GROUP BY sender"""

TOP_SPAM_SENDERS = f"""WITH {_INBOUND_SCORED}, share AS (
  SELECT sender, count(*) AS messages, count(*) FILTER (WHERE prediction = 1.0) AS predicted_spam FROM scored GROUP BY sender
)
SELECT CAST(row_number() OVER (ORDER BY predicted_spam DESC, sender COLLATE "C" ASC) AS INTEGER) AS rank,
       sender, predicted_spam, messages
FROM share WHERE predicted_spam > 0 ORDER BY predicted_spam DESC, sender COLLATE "C" ASC LIMIT 10"""

HOURLY_SPAM_COUNTS_STREAM = f"""WITH {_INBOUND_SCORED}
SELECT date_trunc('hour', timezone('UTC', received_at)) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE prediction = 1.0) AS predicted_spam
FROM scored WHERE logged_at <= received_at + INTERVAL 24 HOURS GROUP BY 1"""

_RESOLVED = f"""readable AS (
  SELECT DISTINCT report_id, msg_id, reported_at,
    CASE WHEN lower(trim(verdict, {TRIM_CHARS})) IN ('spam', '1') THEN 1
         WHEN lower(trim(verdict, {TRIM_CHARS})) IN ('ham', 'not spam', '0') THEN 0 END AS label
  FROM sms_reports
), valid AS (
  SELECT * FROM readable WHERE label IS NOT NULL AND msg_id IN (SELECT msg_id FROM sms_inbound)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY reported_at DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY msg_id) AS reports
  FROM valid
), resolved AS (
  SELECT msg_id, label, reports, reported_at AS decided_at FROM ranked WHERE rn = 1
)"""

EVALUATE_INBOUND_SCORES = f"""WITH {_INBOUND_SCORED}, {_RESOLVED}, counts AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE r.label = 0 AND s.prediction = 0) AS tn, count(*) FILTER (WHERE r.label = 0 AND s.prediction = 1) AS fp,
         count(*) FILTER (WHERE r.label = 1 AND s.prediction = 0) AS fn, count(*) FILTER (WHERE r.label = 1 AND s.prediction = 1) AS tp
  FROM scored s JOIN resolved r USING (msg_id)
)
SELECT rows, tn, fp, fn, tp, (tn + tp) / rows AS accuracy, {_f1('tp', 'fp', 'fn')} AS f1_spam, {_WEIGHTED} AS weighted_f1
FROM counts"""

SENDER_DAILY_SPAM = f"""WITH {_INBOUND_SCORED}
SELECT sender, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE prediction = 1.0) AS predicted_spam
FROM scored GROUP BY 1, 2"""

REPORT_AGREEMENT_BY_SENDER = f"""WITH {_INBOUND_SCORED}, {_RESOLVED}
SELECT s.sender, count(*) AS matched, count(*) FILTER (WHERE s.prediction = r.label) AS agreeing,
       (count(*) FILTER (WHERE s.prediction = r.label)) / count(*) AS agreement
FROM scored s JOIN resolved r USING (msg_id) GROUP BY s.sender"""

RESOLVE_REPORT_VERDICTS_STREAM = f"""WITH {_RESOLVED}
SELECT msg_id, label, reports, decided_at FROM resolved"""

_CV = f"""{CORPUS}, train_rows AS (SELECT msg_id, label, msg_id % 3 AS fold FROM corpus WHERE msg_id % 5 <> 0),
{_tokens('c_tok', 'corpus', 'msg_id, label', 'text')}, {_hashes('c_tok')},
tr_tok AS (SELECT c.msg_id, c.label, r.fold, c.pos, c.token FROM c_tok c JOIN train_rows r USING (msg_id)),
widths AS (SELECT * FROM (VALUES (0, 1000), (1, 2500), (2, 5000), (3, 7500), (4, 10000)) v(wi, f)),
smooth AS (SELECT * FROM (VALUES (0, 0.0), (1, 0.25), (2, 0.5), (3, 0.75), (4, 1.0)) v(ai, a)),
folds AS (SELECT * FROM (VALUES (0), (1), (2)) v(k)),
tok_b AS (
  SELECT t.msg_id, t.label, t.fold, w.f, {_bucket('h.h', 'w.f')} AS bucket
  FROM tr_tok t JOIN token_hash h USING (token) CROSS JOIN widths w
),
fold_counts AS (SELECT f, fold, label, bucket, count(*) AS cnt FROM tok_b GROUP BY 1, 2, 3, 4),
oof AS (
  SELECT fc.f, k.k, fc.label, fc.bucket, sum(fc.cnt) AS cnt
  FROM fold_counts fc JOIN folds k ON fc.fold <> k.k GROUP BY 1, 2, 3, 4
),
oof_tokens AS (SELECT f, k, label, sum(cnt) AS tokens FROM oof GROUP BY 1, 2, 3),
oof_rows AS (
  SELECT k.k, c.label, count(r.msg_id) AS rows
  FROM folds k CROSS JOIN (VALUES (0), (1)) c(label) LEFT JOIN train_rows r ON r.fold <> k.k AND r.label = c.label
  GROUP BY 1, 2
),
classes AS (
  SELECT w.f, r.k, r.label, r.rows, (SELECT sum(rows) FROM oof_rows x WHERE x.k = r.k) AS total_rows,
         coalesce(t.tokens, 0) AS tokens
  FROM widths w CROSS JOIN oof_rows r LEFT JOIN oof_tokens t ON t.f = w.f AND t.k = r.k AND t.label = r.label
),
sums AS (
  SELECT b.msg_id, b.f, s.a, c.label AS cls,
    sum({_log_ratio('coalesce(o.cnt, 0) + s.a', 'c.tokens + s.a * b.f')}) AS ll
  FROM tok_b b CROSS JOIN smooth s
  JOIN classes c ON c.f = b.f AND c.k = b.fold
  LEFT JOIN oof o ON o.f = b.f AND o.k = b.fold AND o.label = c.label AND o.bucket = b.bucket
  GROUP BY 1, 2, 3, 4
),
scores AS (
  SELECT r.msg_id, r.label, r.fold, w.f, w.wi, s.a, s.ai, c.label AS cls,
    {_log_ratio('c.rows + s.a', 'c.total_rows + 2 * s.a')} + coalesce(x.ll, 0) AS score
  FROM train_rows r CROSS JOIN widths w CROSS JOIN smooth s
  JOIN classes c ON c.f = w.f AND c.k = r.fold
  LEFT JOIN sums x ON x.msg_id = r.msg_id AND x.f = w.f AND x.a = s.a AND x.cls = c.label
),
preds AS (
  SELECT msg_id, label, fold, f, wi, a, ai,
    CASE WHEN max(score) FILTER (WHERE cls = 1) > max(score) FILTER (WHERE cls = 0) THEN 1 ELSE 0 END AS prediction
  FROM scores GROUP BY 1, 2, 3, 4, 5, 6, 7
),
fold_counts_cm AS (
  SELECT wi, ai, f, a, fold,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM preds GROUP BY 1, 2, 3, 4, 5
),
cv AS (
  SELECT CAST(wi * 5 + ai AS INTEGER) AS grid_index, CAST(f AS INTEGER) AS num_features, CAST(a AS DOUBLE) AS smoothing,
         CAST(fold AS INTEGER) AS fold, {_WEIGHTED} AS weighted_f1
  FROM fold_counts_cm
),
tuned AS (
  SELECT grid_index, num_features, smoothing, avg(weighted_f1) AS mean_weighted_f1 FROM cv GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY round(mean_weighted_f1, 9) DESC, grid_index) = 1 AS is_best FROM tuned
)"""

_REFIT = f"""{_CV}, best AS (SELECT num_features AS f, smoothing AS a FROM ranked WHERE is_best),
refit_counts AS (
  SELECT t.label, t.bucket, count(*) AS cnt FROM tok_b t JOIN best b ON t.f = b.f GROUP BY 1, 2
),
refit_classes AS (
  SELECT c.label, count(r.msg_id) AS rows,
         coalesce((SELECT sum(cnt) FROM refit_counts x WHERE x.label = c.label), 0) AS tokens
  FROM (VALUES (0), (1)) c(label) LEFT JOIN train_rows r ON r.label = c.label GROUP BY c.label
),
refit AS (
  SELECT b.f AS num_features, b.a AS smoothing, c.label, g.bucket,
    {_log_ratio('c.rows + b.a', '(SELECT sum(rows) FROM refit_classes) + 2 * b.a')} AS log_prior,
    {_log_ratio('coalesce(n.cnt, 0) + b.a', 'c.tokens + b.a * b.f')} AS log_likelihood
  FROM best b CROSS JOIN refit_classes c
  CROSS JOIN (SELECT range::INTEGER AS bucket FROM range(10000)) g
  LEFT JOIN refit_counts n ON n.label = c.label AND n.bucket = g.bucket
  WHERE g.bucket < b.f
),
test_rows AS (SELECT msg_id, label FROM corpus WHERE msg_id % 5 = 0),
test_sums AS (
  SELECT t.msg_id, sum(m0.log_likelihood) AS l0, sum(m1.log_likelihood) AS l1
  FROM c_tok t JOIN test_rows USING (msg_id) JOIN token_hash h USING (token) CROSS JOIN best b
  JOIN refit m0 ON m0.label = 0 AND m0.bucket = {_bucket('h.h', 'b.f')}
  JOIN refit m1 ON m1.label = 1 AND m1.bucket = {_bucket('h.h', 'b.f')}
  GROUP BY t.msg_id
),
test_scored AS (
  SELECT r.msg_id, r.label,
    CASE WHEN (SELECT max(log_prior) FROM refit WHERE label = 1) + coalesce(s.l1, 0)
            > (SELECT max(log_prior) FROM refit WHERE label = 0) + coalesce(s.l0, 0) THEN 1 ELSE 0 END AS prediction
  FROM test_rows r LEFT JOIN test_sums s USING (msg_id)
),
test_counts AS (
  SELECT count(*) AS test_rows,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM test_scored
)"""

REFIT_BEST = f"""WITH {_REFIT}
SELECT CAST(num_features AS INTEGER) AS num_features, CAST(smoothing AS DOUBLE) AS smoothing, label, bucket,
       log_prior, log_likelihood FROM refit"""

EVALUATE_MODEL_NB = f"""WITH {_REFIT}
SELECT CAST(b.f AS INTEGER) AS num_features, CAST(b.a AS DOUBLE) AS smoothing, c.test_rows, c.tn, c.fp, c.fn, c.tp,
       (c.tn + c.tp) / c.test_rows AS accuracy, {_f1('c.tp', 'c.fp', 'c.fn')} AS f1_spam
FROM best b CROSS JOIN test_counts c"""

CROSS_VALIDATE = f"""WITH {_CV}
SELECT grid_index, num_features, smoothing, fold, weighted_f1 FROM cv"""

TUNE_NB = f"""WITH {_CV}
SELECT grid_index, num_features, smoothing, mean_weighted_f1, is_best FROM ranked"""

SPAM_BURSTS_STREAM = f"""WITH {_INBOUND_SCORED}, marked AS (
  SELECT msg_id, sender, received_at, CASE WHEN received_at - lag(received_at) OVER w < INTERVAL 1 HOUR THEN 0 ELSE 1 END AS opens
  FROM scored WHERE prediction = 1.0 WINDOW w AS (PARTITION BY sender ORDER BY received_at, msg_id)
), runs AS (
  SELECT sender, received_at, sum(opens) OVER (PARTITION BY sender ORDER BY received_at, msg_id ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT sender, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS messages FROM runs GROUP BY sender, run"""

EXPLAIN_SPAM_PREDICTIONS = f"""WITH {_INBOUND_SCORED}, weights AS (
  SELECT bucket, max(log_likelihood) FILTER (WHERE label = 1) - max(log_likelihood) FILTER (WHERE label = 0) AS weight FROM model GROUP BY bucket
), told AS (
  SELECT t.msg_id, t.token, count(*) AS occurrences, max(w.weight) * count(*) AS contribution
  FROM m_tok t JOIN scored s USING (msg_id) JOIN token_hash h USING (token) JOIN weights w ON w.bucket = {_bucket('h.h', '1000')}
  WHERE s.prediction = 1.0 GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY round(contribution, 9) DESC, token) AS rank FROM told WHERE round(contribution, 9) > 0
)
SELECT msg_id, CAST(rank AS INTEGER) AS rank, token, occurrences, contribution FROM ranked WHERE rank <= 3"""

RETRAIN_WITH_VERDICTS = f"""WITH {CORPUS}, {_RESOLVED}, judged AS (
  SELECT DISTINCT r.msg_id, r.label, r.decided_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AS later, m.body AS text
  FROM resolved r JOIN sms_inbound m USING (msg_id)
), {_tokens('c_tok', 'corpus', 'msg_id, label', 'text')}, {_tokens('j_tok', 'judged', 'msg_id, label, later', 'text')},
all_tokens AS (SELECT token FROM c_tok UNION SELECT token FROM j_tok), {_hashes('all_tokens')},
extended AS (SELECT msg_id, label FROM corpus UNION ALL SELECT msg_id, label FROM judged WHERE NOT later),
e_tok AS (SELECT msg_id, label, pos, token FROM c_tok UNION ALL SELECT msg_id, label, pos, token FROM j_tok WHERE NOT later),
test_rows AS (SELECT msg_id, label FROM judged WHERE later), t_tok AS (SELECT msg_id, token FROM j_tok WHERE later),
{_nb_model('old_model', 'corpus', 'c_tok', 1000, 1.0)}, {_nb_model('new_model', 'extended', 'e_tok', 1000, 1.0)},
{_nb_scores('old_scores', 'test_rows', 't_tok', 'msg_id', 'old_model', 1000)}, {_nb_scores('new_scores', 'test_rows', 't_tok', 'msg_id', 'new_model', 1000)},
models AS (SELECT 'current' AS model, count(*) AS training_rows FROM corpus UNION ALL SELECT 'retrained', count(*) FROM extended),
predicted AS (SELECT 'current' AS model, msg_id, prediction FROM old_scores UNION ALL SELECT 'retrained', msg_id, prediction FROM new_scores),
counts AS (
  SELECT m.model, m.training_rows, count(t.msg_id) AS test_rows,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM models m LEFT JOIN predicted p USING (model) LEFT JOIN test_rows t USING (msg_id) GROUP BY 1, 2
), measured AS (
  SELECT *, (tn + tp) / nullif(test_rows, 0) AS accuracy, CASE WHEN test_rows > 0 THEN {_f1('tp', 'fp', 'fn')} END AS f1_spam,
         CASE WHEN test_rows > 0 THEN {_WEIGHTED} END AS weighted_f1
  FROM counts
)
SELECT *, row_number() OVER (ORDER BY round(weighted_f1, 9) DESC NULLS LAST, model) = 1 AS is_best FROM measured"""


def _fold_model(k: int) -> str:
    """CTEs ``scores_<k>``: the rows of fold k, scored by naive Bayes trained on the other folds."""
    return f"""train_{k} AS (SELECT msg_id, label FROM lines WHERE fold <> {k}), tok_{k} AS (SELECT * FROM l_tok WHERE fold <> {k}),
own_{k} AS (SELECT msg_id FROM lines WHERE fold = {k}), own_tok_{k} AS (SELECT * FROM l_tok WHERE fold = {k}),
{_nb_model(f'model_{k}', f'train_{k}', f'tok_{k}', 1000, 1.0)}, {_nb_scores(f'scores_{k}', f'own_{k}', f'own_tok_{k}', 'msg_id', f'model_{k}', 1000)}"""


SUSPECT_CORPUS_LABELS = f"""WITH {CORPUS}, lines AS (
  SELECT msg_id, text, label, (min(msg_id) OVER w % 3 + 3) % 3 AS fold, count(*) OVER w - 1 AS copies, sum(label) OVER w AS spam, count(*) OVER w AS n
  FROM corpus WINDOW w AS (PARTITION BY coalesce(text, ''))
), {_tokens('l_tok', 'lines', 'msg_id, label, fold', 'text')}, {_hashes('l_tok')},
{_fold_model(0)}, {_fold_model(1)}, {_fold_model(2)},
judged AS (SELECT * FROM scores_0 UNION ALL SELECT * FROM scores_1 UNION ALL SELECT * FROM scores_2)
SELECT l.msg_id, l.text, l.label, j.score_1 - j.score_0 AS margin, l.copies,
       CAST(CASE WHEN l.label = 1 THEN l.n - l.spam ELSE l.spam END AS BIGINT) AS copies_other_label
FROM lines l JOIN judged j USING (msg_id) WHERE j.prediction <> l.label"""

REPORTED_MISTAKES_STREAM = f"""WITH {_INBOUND_SCORED}, {_RESOLVED}
SELECT s.msg_id, s.sender, s.received_at, s.prediction, r.label, r.decided_at
FROM scored s JOIN resolved r USING (msg_id) WHERE s.prediction <> r.label"""

SENDER_RECORD_AT_RECEIPT = f"""WITH {_INBOUND_SCORED}, {_RESOLVED}, pairs AS (
  SELECT m.msg_id, e.msg_id AS earlier, e.prediction, m.received_at FROM scored m JOIN scored e ON e.sender = m.sender AND e.received_at < m.received_at
), judged AS (
  SELECT p.msg_id, p.earlier, arg_max(v.label, (v.reported_at, v.report_id)) AS label
  FROM pairs p JOIN valid v ON v.msg_id = p.earlier AND v.reported_at < p.received_at GROUP BY 1, 2
), sent AS (
  SELECT msg_id, count(*) AS n, count(*) FILTER (WHERE prediction = 1.0) AS spam FROM pairs GROUP BY 1
), told AS (
  SELECT msg_id, count(*) FILTER (WHERE label = 1) AS spam, count(*) FILTER (WHERE label = 0) AS ham FROM judged GROUP BY 1
)
SELECT m.msg_id, m.sender, m.received_at, coalesce(s.n, 0) AS earlier_messages, coalesce(s.spam, 0) AS earlier_predicted_spam,
       coalesce(t.spam, 0) AS spam_verdicts, coalesce(t.ham, 0) AS ham_verdicts
FROM scored m LEFT JOIN sent s USING (msg_id) LEFT JOIN told t USING (msg_id)"""

BUILD_NEXT_CORPUS = f"""WITH {CORPUS}, {_RESOLVED}, every AS (
  SELECT text, label FROM corpus
  UNION ALL SELECT decode(sms), label FROM sms_catalog WHERE try(decode(sms)) IS NOT NULL
  UNION ALL SELECT m.body, r.label FROM resolved r JOIN (SELECT DISTINCT msg_id, body FROM sms_inbound) m USING (msg_id)
)
SELECT text AS x, CASE WHEN sum(2 * label - 1) > 0 THEN '1' ELSE '0' END AS y
FROM every WHERE text <> '' GROUP BY text HAVING sum(2 * label - 1) <> 0"""


QUERIES = {
    "build_next_corpus": BUILD_NEXT_CORPUS,
    "sender_record_at_receipt": SENDER_RECORD_AT_RECEIPT,
    "reported_mistakes_stream": REPORTED_MISTAKES_STREAM,
    "tokenize": TOKENIZE,
    "hashing_tf": HASHING_TF,
    "featurize_grid_widths": FEATURIZE_GRID_WIDTHS,
    "hash_collision_stats": HASH_COLLISION_STATS,
    "train_nb": TRAIN_NB,
    "train_nb_stream": TRAIN_NB,
    "predict_nb": PREDICT_NB,
    "prediction_pairs": PREDICTION_PAIRS,
    "accuracy": ACCURACY,
    "f_measure_by_label": F_MEASURE_BY_LABEL,
    "weighted_f1": WEIGHTED_F1,
    "confusion_matrix": CONFUSION_MATRIX,
    "score_inbound_batch": SCORE_INBOUND_BATCH,
    "score_inbound_stream": SCORE_INBOUND_BATCH,
    "merge_inbound_scores": MERGE_INBOUND_SCORES,
    "daily_spam_counts": DAILY_SPAM_COUNTS,
    "sender_spam_share": SENDER_SPAM_SHARE,
    "top_spam_senders": TOP_SPAM_SENDERS,
    "hourly_spam_counts_stream": HOURLY_SPAM_COUNTS_STREAM,
    "evaluate_inbound_scores": EVALUATE_INBOUND_SCORES,
    "resolve_report_verdicts_stream": RESOLVE_REPORT_VERDICTS_STREAM,
    "sender_daily_spam": SENDER_DAILY_SPAM,
    "report_agreement_by_sender": REPORT_AGREEMENT_BY_SENDER,
    "cross_validate": CROSS_VALIDATE,
    "tune_nb": TUNE_NB,
    "refit_best": REFIT_BEST,
    "evaluate_model_nb": EVALUATE_MODEL_NB,
    "spam_bursts_stream": SPAM_BURSTS_STREAM,
    "explain_spam_predictions": EXPLAIN_SPAM_PREDICTIONS,
    "retrain_with_verdicts": RETRAIN_WITH_VERDICTS,
    "suspect_corpus_labels": SUSPECT_CORPUS_LABELS,
}
