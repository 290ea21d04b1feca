"""Reference SQL (DuckDB dialect) for the jobs' results, written the direct way.

Each constant is one statement over the input tables registered as views under their names
(``load_curve``, ``contracts``, ``tariff_rates``, ...). The statements compute results by
definition - direct sums over readings, scenario x reading joins, explicit windows - and so
check the compact histograms and array lookups of the Spark jobs independently.
"""

from __future__ import annotations

_TS_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_SLOT_RE = "([01][0-9]|2[0-3])[hH]([0-5][0-9])-([01][0-9]|2[0-3])[hH]([0-5][0-9])"

# Valid readings (copies counted once) and their derived columns.
_READINGS = f"""
raw_parsed AS (
  SELECT meter_id, ts AS ts_raw, quantity, value, step, received_at,
         CASE WHEN regexp_full_match(ts, '{_TS_RE}') THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS ts_p,
         CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS watts_p,
         CASE WHEN regexp_full_match(step, 'PT[0-9]+M')
              THEN TRY_CAST(regexp_extract(step, 'PT([0-9]+)M', 1) AS INTEGER) END AS step_p
  FROM load_curve
),
valid_raw AS (
  SELECT * FROM raw_parsed
  WHERE upper(trim(quantity)) = 'PA' AND ts_p IS NOT NULL AND watts_p IS NOT NULL AND step_p >= 1
),
valid AS (
  SELECT DISTINCT meter_id, ts_raw, quantity, value, step, ts_p, watts_p, step_p FROM valid_raw
),
readings AS (
  SELECT meter_id, CAST(ts_p AS TIMESTAMP) AS ts, watts_p AS watts, step_p AS step_min,
         watts_p / 1000.0 AS kw, watts_p * step_p / 60000.0 AS kwh, (watts_p * 11 + 5) // 10 AS peak_va
  FROM valid
)"""

# Off-peak schedules per contract, and readings with their band (meters with a bad schedule dropped).
_SCHEDULES = f"""
sched_pieces AS (
  SELECT meter_id,
         list_filter(string_split(regexp_replace(coalesce(offpeak, '22h00-06h00'), '[\\s()]', '', 'g'), ';'),
                     lambda p: contains(p, '-')) AS pieces
  FROM contracts
),
sched AS (
  SELECT meter_id,
         len(list_filter(pieces, lambda p: NOT regexp_full_match(p, '{_SLOT_RE}'))) = 0 AS valid,
         list_transform(pieces, lambda p: {{'s': TRY_CAST(substr(p, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(p, 4, 2) AS INTEGER) * 60,
                                       'e': TRY_CAST(substr(p, 7, 2) AS INTEGER) * 3600 + TRY_CAST(substr(p, 10, 2) AS INTEGER) * 60}}) AS slots
  FROM sched_pieces
),
with_tod AS (
  SELECT r.*, hour(r.ts) * 3600 + minute(r.ts) * 60 + second(r.ts) AS tod,
         coalesce(s.slots, [{{'s': 79200, 'e': 21600}}]) AS slots
  FROM readings r LEFT JOIN sched s USING (meter_id)
  WHERE coalesce(s.valid, true)
),
enriched AS (
  SELECT meter_id, ts, watts, step_min, kwh, peak_va,
         CASE WHEN month(ts) IN (11, 12, 1, 2, 3) THEN 'H' ELSE 'B' END AS season,
         CASE WHEN len(list_filter(slots, lambda x: CASE WHEN x.s < x.e THEN tod >= x.s AND tod <= x.e
                                                    ELSE tod >= x.s OR tod <= x.e END)) > 0 THEN 'HC' ELSE 'HP' END AS period
  FROM with_tod
),
enriched_b AS (SELECT *, period || season AS band FROM enriched)"""

# Trailing year (fleet-wide latest valid reading) of the enriched readings.
_TRAILING = """
win AS (SELECT max(ts) AS mx, max(ts) - INTERVAL 365 DAY AS mn FROM readings),
tr AS (SELECT e.* FROM enriched_b e, win WHERE e.ts >= win.mn AND e.ts <= win.mx)"""

_PROFILE = """
band_sums AS (
  SELECT meter_id, band, sum(watts * step_min) AS wmin, max(peak_va) AS pk, sum(step_min) AS minutes, count(*) AS n
  FROM tr GROUP BY meter_id, band
),
profile AS (
  SELECT m.meter_id, m.first_ts, m.last_ts,
         CAST(floor(epoch(m.last_ts - m.first_ts) / 86400) AS BIGINT) AS days, m.pk / 1000.0 AS peak_kva,
         CAST(coalesce(max(CASE WHEN b.band = 'HPH' THEN b.wmin END), 0) // 60000 AS BIGINT) AS kwh_hph,
         CAST(coalesce(max(CASE WHEN b.band = 'HCH' THEN b.wmin END), 0) // 60000 AS BIGINT) AS kwh_hch,
         CAST(coalesce(max(CASE WHEN b.band = 'HPB' THEN b.wmin END), 0) // 60000 AS BIGINT) AS kwh_hpb,
         CAST(coalesce(max(CASE WHEN b.band = 'HCB' THEN b.wmin END), 0) // 60000 AS BIGINT) AS kwh_hcb,
         max(CASE WHEN b.band = 'HPH' THEN b.pk END) / 1000.0 AS peak_hph,
         max(CASE WHEN b.band = 'HCH' THEN b.pk END) / 1000.0 AS peak_hch,
         max(CASE WHEN b.band = 'HPB' THEN b.pk END) / 1000.0 AS peak_hpb,
         max(CASE WHEN b.band = 'HCB' THEN b.pk END) / 1000.0 AS peak_hcb
  FROM (SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts, max(peak_va) AS pk FROM tr GROUP BY meter_id) m
  JOIN band_sums b USING (meter_id)
  GROUP BY m.meter_id, m.first_ts, m.last_ts, m.pk
)"""

_CURVE = """
levels AS (
  SELECT meter_id, band, peak_va, sum(step_min) AS minutes, count(*) AS readings FROM tr GROUP BY meter_id, band, peak_va
),
curve AS (
  SELECT meter_id, band, peak_va, peak_va / 1000.0 AS kva, minutes,
         sum(minutes) OVER (PARTITION BY meter_id, band ORDER BY peak_va DESC) AS cum_minutes
  FROM levels
)"""

_SEEDS = """
seeds AS (
  SELECT meter_id, band,
         coalesce((max(CASE WHEN cum_minutes >= 600 THEN peak_va END) + 999) // 1000, (max(peak_va) + 999) // 1000) AS seed_kva,
         max(CASE WHEN cum_minutes >= 600 THEN peak_va END) IS NULL AS used_fallback
  FROM curve GROUP BY meter_id, band
),
cascaded AS (
  SELECT p.meter_id,
         greatest(36, coalesce(s1.seed_kva, 36)) AS p_hph,
         greatest(greatest(36, coalesce(s1.seed_kva, 36)), coalesce(s2.seed_kva, 0)) AS p_hch,
         greatest(greatest(36, coalesce(s1.seed_kva, 36)), coalesce(s2.seed_kva, 0), coalesce(s3.seed_kva, 0)) AS p_hpb,
         greatest(greatest(36, coalesce(s1.seed_kva, 36)), coalesce(s2.seed_kva, 0), coalesce(s3.seed_kva, 0),
                  coalesce(s4.seed_kva, 0)) AS p_hcb
  FROM profile p
  LEFT JOIN seeds s1 ON s1.meter_id = p.meter_id AND s1.band = 'HPH'
  LEFT JOIN seeds s2 ON s2.meter_id = p.meter_id AND s2.band = 'HCH'
  LEFT JOIN seeds s3 ON s3.meter_id = p.meter_id AND s3.band = 'HPB'
  LEFT JOIN seeds s4 ON s4.meter_id = p.meter_id AND s4.band = 'HCB'
)"""

_SCENARIOS = """
cur AS (
  SELECT c.meter_id, upper(trim(c.tariff)) AS tariff,
         CASE WHEN upper(trim(c.tariff)) LIKE 'BTINF%' THEN c.power_kva ELSE c.p_hcb END AS power_kva,
         CASE WHEN upper(trim(c.tariff)) LIKE 'BTINF%' THEN c.power_kva ELSE c.p_hph END AS p_hph,
         CASE WHEN upper(trim(c.tariff)) LIKE 'BTINF%' THEN c.power_kva ELSE c.p_hch END AS p_hch,
         CASE WHEN upper(trim(c.tariff)) LIKE 'BTINF%' THEN c.power_kva ELSE c.p_hpb END AS p_hpb,
         CASE WHEN upper(trim(c.tariff)) LIKE 'BTINF%' THEN c.power_kva ELSE c.p_hcb END AS p_hcb
  FROM contracts c JOIN profile p USING (meter_id)
  WHERE upper(trim(c.tariff)) IN ('BTSUPCU', 'BTSUPLU', 'BTINFCU4', 'BTINFMU4', 'BTINFLU')
),
cur_ok AS (
  SELECT * FROM cur WHERE power_kva IS NOT NULL AND p_hph IS NOT NULL AND p_hch IS NOT NULL
                      AND p_hpb IS NOT NULL AND p_hcb IS NOT NULL
),
tariff_order AS (
  SELECT * FROM (VALUES ('BTINFCU4', 1), ('BTINFMU4', 2), ('BTINFLU', 3), ('BTSUPCU', 1), ('BTSUPLU', 2)) t(tariff, t_ord)
),
cands AS (
  SELECT meter_id, 'current' AS origin, tariff, power_kva, p_hph, p_hch, p_hpb, p_hcb, NULL::INTEGER AS iteration,
         0 AS grp, 0 AS ord, 0 AS t_ord FROM cur_ok
  UNION ALL
  SELECT p.meter_id, 'small', t.tariff, g.pw, g.pw, g.pw, g.pw, g.pw, NULL::INTEGER, 1, g.pw, t.t_ord
  FROM profile p, (SELECT range AS pw FROM range(3, 36)) g, tariff_order t
  WHERE t.tariff LIKE 'BTINF%'
  UNION ALL
  SELECT c.meter_id, 'ladder', t.tariff, c.p_hcb - c.i, c.p_hph - c.i, c.p_hch - c.i, c.p_hpb - c.i, c.p_hcb - c.i,
         CAST(c.i AS INTEGER), 2, c.i, t.t_ord
  FROM (SELECT *, unnest(range(0, p_hph - 35)) AS i FROM cascaded) c, tariff_order t
  WHERE t.tariff LIKE 'BTSUP%'
),
flagged AS (
  SELECT s.*, (s.origin = 'current') OR coalesce(k.tariff = s.tariff AND k.p_hph = s.p_hph AND k.p_hch = s.p_hch
                                                  AND k.p_hpb = s.p_hpb AND k.p_hcb = s.p_hcb, false) AS is_current
  FROM cands s LEFT JOIN cur_ok k USING (meter_id)
),
feasible AS (
  SELECT f.* FROM flagged f JOIN profile p USING (meter_id)
  WHERE f.origin <> 'small' OR f.power_kva * 1000 >= round(p.peak_kva * 1000) OR f.is_current
),
scen AS (
  SELECT meter_id, origin, tariff, CAST(power_kva AS INTEGER) AS power_kva, CAST(p_hph AS INTEGER) AS p_hph,
         CAST(p_hch AS INTEGER) AS p_hch, CAST(p_hpb AS INTEGER) AS p_hpb, CAST(p_hcb AS INTEGER) AS p_hcb,
         iteration, is_current,
         CAST(row_number() OVER (PARTITION BY meter_id ORDER BY grp, ord, t_ord) AS INTEGER) AS rank
  FROM feasible
)"""

_OVERRUN = """
tuples AS (SELECT DISTINCT meter_id, p_hph, p_hch, p_hpb, p_hcb FROM scen),
overrun AS (
  SELECT t.meter_id, t.p_hph, t.p_hch, t.p_hpb, t.p_hcb,
         coalesce(sum(CASE WHEN r.band = 'HPH' AND r.peak_va > t.p_hph * 1000 THEN r.step_min END), 0) / 60.0 AS h_hph,
         coalesce(sum(CASE WHEN r.band = 'HCH' AND r.peak_va > t.p_hch * 1000 THEN r.step_min END), 0) / 60.0 AS h_hch,
         coalesce(sum(CASE WHEN r.band = 'HPB' AND r.peak_va > t.p_hpb * 1000 THEN r.step_min END), 0) / 60.0 AS h_hpb,
         coalesce(sum(CASE WHEN r.band = 'HCB' AND r.peak_va > t.p_hcb * 1000 THEN r.step_min END), 0) / 60.0 AS h_hcb
  FROM tuples t LEFT JOIN tr r USING (meter_id)
  GROUP BY t.meter_id, t.p_hph, t.p_hch, t.p_hpb, t.p_hcb
)"""

_PRICED = """
rates AS (SELECT * FROM tariff_rates WHERE valid_from <= DATE '2025-08-01' AND valid_to > DATE '2025-08-01'),
priced AS (
  SELECT s.*, DATE '2025-08-01' AS period_start, DATE '2026-07-31' AS period_end, 365 AS days,
         p.kwh_hph + p.kwh_hpb AS kwh_hp, p.kwh_hch + p.kwh_hcb AS kwh_hc,
         p.kwh_hph + p.kwh_hch + p.kwh_hpb + p.kwh_hcb AS kwh_base,
         o.h_hph + o.h_hch + o.h_hpb + o.h_hcb AS overrun_h,
         (CAST(r.mgmt_eur AS DOUBLE) + CAST(r.metering_eur AS DOUBLE)
          + CAST(r.power_rate_hph AS DOUBLE) * s.p_hph + CAST(r.power_rate_hch AS DOUBLE) * (s.p_hch - s.p_hph)
          + CAST(r.power_rate_hpb AS DOUBLE) * (s.p_hpb - s.p_hch) + CAST(r.power_rate_hcb AS DOUBLE) * (s.p_hcb - s.p_hpb))
          * (1 + CAST(r.levy AS DOUBLE)) * 365 / 365 AS fixed_eur,
         (p.kwh_hph * CAST(r.cents_hph AS DOUBLE) + p.kwh_hch * CAST(r.cents_hch AS DOUBLE)
          + p.kwh_hpb * CAST(r.cents_hpb AS DOUBLE) + p.kwh_hcb * CAST(r.cents_hcb AS DOUBLE)) / 100 AS energy_eur,
         (o.h_hph + o.h_hch + o.h_hpb + o.h_hcb) * CAST(r.overrun_eur_h AS DOUBLE) AS overrun_eur
  FROM scen s JOIN profile p USING (meter_id) JOIN rates r USING (tariff)
  JOIN overrun o USING (meter_id, p_hph, p_hch, p_hpb, p_hcb)
),
priced_full AS (
  SELECT *, energy_eur + overrun_eur AS variable_eur, fixed_eur + energy_eur + overrun_eur AS total_eur FROM priced
)"""

_RECOMMEND = """
cand AS (SELECT * FROM priced_full WHERE origin <> 'current' {extra}),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY total_eur, rank) AS rn FROM cand) WHERE rn = 1
),
curr AS (
  SELECT meter_id, tariff, total_eur, fixed_eur, variable_eur,
         CASE WHEN tariff LIKE 'BTSUP%' THEN p_hph || ' / ' || p_hch || ' / ' || p_hpb || ' / ' || p_hcb || ' kVA'
              ELSE power_kva || ' kVA' END AS label
  FROM priced_full WHERE origin = 'current'
),
rec AS (
  SELECT p.meter_id, c.tariff AS current_tariff, c.label AS current_label, c.total_eur AS current_total_eur,
         b.origin AS best_origin, b.tariff AS best_tariff, b.power_kva AS best_power_kva, b.p_hph AS best_p_hph,
         b.p_hch AS best_p_hch, b.p_hpb AS best_p_hpb, b.p_hcb AS best_p_hcb, b.total_eur AS best_total_eur,
         b.is_current AS best_is_current, c.fixed_eur - b.fixed_eur AS saving_fixed_eur,
         c.variable_eur - b.variable_eur AS saving_variable_eur, c.total_eur - b.total_eur AS saving_total_eur,
         CASE WHEN c.total_eur <> 0 THEN (c.total_eur - b.total_eur) / c.total_eur * 100 END AS saving_pct
  FROM profile p LEFT JOIN curr c USING (meter_id) LEFT JOIN best b USING (meter_id)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_BASE = (_READINGS, _SCHEDULES, _TRAILING)
_SCEN = (*_BASE, _PROFILE, _CURVE, _SEEDS, _SCENARIOS)
_PRICE = (*_SCEN, _OVERRUN, _PRICED)

ACTIVE_POWER_READINGS_SQL = _with(_READINGS) + "\nSELECT * FROM readings"

TRAILING_YEAR_READINGS_SQL = _with(
    _READINGS, "win AS (SELECT max(ts) AS mx FROM readings)"
) + "\nSELECT r.* FROM readings r, win WHERE r.ts >= win.mx - INTERVAL 365 DAY AND r.ts <= win.mx"

ENRICHED_READINGS_SQL = _with(_READINGS, _SCHEDULES) + (
    "\nSELECT meter_id, ts, watts, step_min, kwh, peak_va, season, period, band FROM enriched_b"
)

METER_SPAN_SQL = _with(_READINGS) + """
SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(floor(epoch(max(ts) - min(ts)) / 86400) AS BIGINT) AS days, max(peak_va) / 1000.0 AS peak_kva
FROM readings GROUP BY meter_id"""

BAND_TOTALS_SQL = _with(*_BASE) + """
SELECT meter_id, band, sum(watts * step_min) / 60000.0 AS kwh, max(peak_va) / 1000.0 AS peak_kva,
       sum(step_min) AS minutes, count(*) AS readings
FROM tr GROUP BY meter_id, band"""

METER_PROFILE_SQL = _with(*_BASE, _PROFILE) + "\nSELECT * FROM profile"

LEVEL_DURATIONS_SQL = _with(*_BASE, _CURVE) + "\nSELECT * FROM levels"

DURATION_CURVE_SQL = _with(*_BASE, _CURVE) + (
    "\nSELECT meter_id, band, peak_va, kva, minutes, cum_minutes, cum_minutes / 60.0 AS hours FROM curve"
)

DURATION_CURVE_HEAD_SQL = _with(*_BASE, _CURVE) + (
    "\nSELECT meter_id, band, peak_va, kva, minutes, cum_minutes, cum_minutes / 60.0 AS hours FROM curve"
    " WHERE cum_minutes <= 50 * 60"
)

POWER_HISTOGRAM_SQL = _with(*_BASE, _CURVE) + """
SELECT meter_id, band, (peak_va + 500) // 1000 AS kva_bin, sum(minutes) / 60.0 AS hours
FROM curve WHERE cum_minutes <= 3000 GROUP BY meter_id, band, (peak_va + 500) // 1000"""

THRESHOLD_BOUNDS_SQL = _with(*_BASE) + """
SELECT meter_id, min(peak_va) // 1000 AS min_kva, max(peak_va) // 1000 AS max_kva,
       (min(peak_va) // 1000 + max(peak_va) // 1000) // 2 AS mid_kva
FROM tr GROUP BY meter_id"""

HOURS_AT_OR_ABOVE_SQL = _with(
    *_BASE,
    """bounds AS (SELECT meter_id, (min(peak_va) // 1000 + max(peak_va) // 1000) // 2 AS t FROM tr GROUP BY meter_id),
per_band AS (
  SELECT r.meter_id, r.band, b.t AS threshold_kva, sum(r.step_min) / 60.0 AS hours
  FROM tr r JOIN bounds b USING (meter_id) WHERE r.peak_va >= b.t * 1000 GROUP BY r.meter_id, r.band, b.t
)""",
) + """
SELECT * FROM per_band
UNION ALL
SELECT meter_id, 'TOTAL', threshold_kva, sum(hours) FROM per_band GROUP BY meter_id, threshold_kva"""

FLEET_SUMMARY_SQL = _with(*_BASE, _PROFILE) + """
SELECT count(*) AS meters, sum(kwh_hph + kwh_hch + kwh_hpb + kwh_hcb) AS kwh_total, sum(kwh_hph) AS kwh_hph,
       sum(kwh_hch) AS kwh_hch, sum(kwh_hpb) AS kwh_hpb, sum(kwh_hcb) AS kwh_hcb,
       (SELECT mn FROM win) AS window_start, (SELECT mx FROM win) AS window_end, max(days) AS max_days
FROM profile"""

CURVE_SUMMARY_SQL = _with(_READINGS) + """
SELECT meter_id, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts, max(watts) / 1000.0 AS max_kw
FROM readings GROUP BY meter_id
UNION ALL
SELECT NULL, count(*), min(ts), max(ts), max(watts) / 1000.0 FROM readings"""

METER_LIST_SQL = _with(_READINGS) + """
SELECT meter_id, (SELECT count(DISTINCT meter_id) FROM readings) AS meter_count FROM (SELECT DISTINCT meter_id FROM readings)"""

COVERAGE_FLAGS_SQL = _with(_READINGS) + """
SELECT meter_id, CAST(floor(epoch(max(ts) - min(ts)) / 86400) AS BIGINT) AS days,
       floor(epoch(max(ts) - min(ts)) / 86400) < 365 AS short_span, count(DISTINCT step_min) AS steps,
       count(DISTINCT step_min) > 1 AS mixed_steps, arg_min(step_min, (ts, step_min)) AS first_step_min
FROM readings GROUP BY meter_id"""

SEED_POWERS_SQL = _with(*_BASE, _PROFILE, _CURVE, _SEEDS) + "\nSELECT * FROM seeds"

CASCADED_SEED_POWERS_SQL = _with(*_BASE, _PROFILE, _CURVE, _SEEDS) + "\nSELECT * FROM cascaded"

_SCEN_COLS = "meter_id, origin, tariff, power_kva, p_hph, p_hch, p_hpb, p_hcb, iteration, is_current"

ALL_SCENARIOS_SQL = _with(*_SCEN) + f"\nSELECT {_SCEN_COLS}, rank FROM scen"
CURRENT_SCENARIOS_SQL = _with(*_SCEN) + f"\nSELECT {_SCEN_COLS} FROM scen WHERE origin = 'current'"
LADDER_SCENARIOS_SQL = _with(*_SCEN) + f"\nSELECT {_SCEN_COLS} FROM scen WHERE origin = 'ladder'"
SMALL_SUPPLY_SCENARIOS_SQL = _with(*_SCEN) + f"\nSELECT {_SCEN_COLS} FROM scen WHERE origin = 'small'"

BAND_OVERRUN_HOURS_SQL = _with(*_SCEN, _OVERRUN) + (
    "\nSELECT *, h_hph + h_hch + h_hpb + h_hcb AS overrun_h FROM overrun"
)

POWER_LABELS_SQL = _with(*_SCEN) + """
SELECT meter_id, rank,
       CASE WHEN tariff LIKE 'BTSUP%' THEN p_hph || ' / ' || p_hch || ' / ' || p_hpb || ' / ' || p_hcb || ' kVA'
            ELSE power_kva || ' kVA' END AS label
FROM scen"""

PRICED_SCENARIOS_SQL = _with(*_PRICE) + """
SELECT meter_id, origin, tariff, power_kva, p_hph, p_hch, p_hpb, p_hcb, iteration, is_current, rank,
       period_start, period_end, days, kwh_hp, kwh_hc, kwh_base, overrun_h, fixed_eur, energy_eur, overrun_eur,
       variable_eur, total_eur
FROM priced_full"""

MULTIBAND_CONTRACT_STUDY_SQL = _with(*_PRICE, _RECOMMEND.format(extra="")) + "\nSELECT * FROM rec"

RECOMMENDATION_EXCLUDING_CURRENT_SQL = _with(*_PRICE, _RECOMMEND.format(extra="AND NOT is_current")) + (
    "\nSELECT * FROM rec"
)

# The study once for every case: name, winter months, peak factor in percent.
_CASES = (
    ("base", "11, 12, 1, 2, 3", 110),
    ("no_margin", "11, 12, 1, 2, 3", 100),
    ("high_margin", "11, 12, 1, 2, 3", 125),
    ("long_winter", "10, 11, 12, 1, 2, 3, 4", 110),
)


def _case(name: str, winter: str, percent: int) -> str:
    study = MULTIBAND_CONTRACT_STUDY_SQL.replace("IN (11, 12, 1, 2, 3)", f"IN ({winter})")
    study = study.replace("(watts_p * 11 + 5) // 10", f"(watts_p * {percent} + 50) // 100")
    return f"SELECT '{name}' AS case_name, * FROM ({study})"


ASSUMPTION_STUDY_SQL = f"""WITH cases AS ({" UNION ALL ".join(_case(*c) for c in _CASES)})
SELECT c.meter_id, c.case_name, c.best_tariff AS tariff, c.best_power_kva AS power_kva, c.best_p_hph AS p_hph,
       c.best_p_hch AS p_hch, c.best_p_hpb AS p_hpb, c.best_p_hcb AS p_hcb, c.best_total_eur AS total_eur,
       c.best_tariff LIKE 'BTINF%' AS small_supply,
       (c.best_tariff, c.best_p_hph, c.best_p_hch, c.best_p_hpb, c.best_p_hcb)
         = (b.best_tariff, b.best_p_hph, b.best_p_hch, b.best_p_hpb, b.best_p_hcb) AS same_as_base
FROM cases c JOIN cases b ON c.meter_id = b.meter_id AND b.case_name = 'base'"""

_OLD_PRICED = (
    _PRICED.replace("2025-08-01", "2024-08-01")
    .replace("rates AS", "old_rates AS")
    .replace("JOIN rates r", "JOIN old_rates r")
    .replace("priced AS", "old_priced AS")
    .replace("priced_full AS", "old_full AS")
    .replace("FROM priced\n", "FROM old_priced\n")
)

RATE_REVISION_STUDY_SQL = _with(*_PRICE, _OLD_PRICED) + """,
both_dates AS (
  SELECT n.*, o.total_eur AS old_eur,
         row_number() OVER (PARTITION BY n.meter_id, n.origin = 'current' ORDER BY o.total_eur, n.rank) AS old_place,
         row_number() OVER (PARTITION BY n.meter_id, n.origin = 'current' ORDER BY n.total_eur, n.rank) AS new_place
  FROM priced_full n JOIN old_full o USING (meter_id, rank)
)
SELECT o.meter_id, o.tariff AS old_tariff, o.p_hph AS old_p_hph, o.p_hch AS old_p_hch, o.p_hpb AS old_p_hpb,
       o.p_hcb AS old_p_hcb, o.old_eur AS old_total_eur, n.tariff AS new_tariff, n.p_hph AS new_p_hph,
       n.p_hch AS new_p_hch, n.p_hpb AS new_p_hpb, n.p_hcb AS new_p_hcb, n.total_eur AS new_total_eur,
       o.total_eur AS kept_eur, c.old_eur AS current_old_eur, c.total_eur AS current_new_eur,
       (o.tariff, o.p_hph, o.p_hch, o.p_hpb, o.p_hcb) <> (n.tariff, n.p_hph, n.p_hch, n.p_hpb, n.p_hcb) AS switch
FROM both_dates o
JOIN both_dates n ON n.meter_id = o.meter_id AND n.origin <> 'current' AND n.new_place = 1
LEFT JOIN both_dates c ON c.meter_id = o.meter_id AND c.origin = 'current'
WHERE o.origin <> 'current' AND o.old_place = 1"""

BEST_CONTRACT_SQL = _with(*_PRICE, _RECOMMEND.format(extra="")) + """
SELECT meter_id, rank, origin, tariff, power_kva, p_hph, p_hch, p_hpb, p_hcb, is_current, fixed_eur, variable_eur, total_eur
FROM best"""

BEST_PER_TARIFF_SQL = _with(*_PRICE) + """
SELECT meter_id, tariff, count(*) AS candidates, min(total_eur) AS min_total_eur,
       arg_min(rank, (total_eur, rank)) AS rank, arg_min(power_kva, (total_eur, rank)) AS power_kva,
       arg_min(p_hph, (total_eur, rank)) AS p_hph, arg_min(p_hch, (total_eur, rank)) AS p_hch,
       arg_min(p_hpb, (total_eur, rank)) AS p_hpb, arg_min(p_hcb, (total_eur, rank)) AS p_hcb
FROM priced_full WHERE origin <> 'current' GROUP BY meter_id, tariff"""

SCENARIO_SUMMARY_SQL = _with(*_PRICE) + """
SELECT meter_id, count(*) AS scenarios, count(*) FILTER (WHERE origin <> 'current') AS candidates,
       count(*) FILTER (WHERE origin = 'small') AS small, count(*) FILTER (WHERE origin = 'ladder') AS ladder,
       min(total_eur) FILTER (WHERE origin <> 'current') AS min_total_eur,
       max(total_eur) FILTER (WHERE origin <> 'current') AS max_total_eur,
       max(total_eur) FILTER (WHERE origin = 'current') AS current_total_eur
FROM priced_full GROUP BY meter_id"""

COST_CURVE_SQL = _with(*_PRICE, _RECOMMEND.format(extra="")) + """
SELECT f.meter_id, f.rank, f.origin, f.tariff, f.power_kva, f.total_eur, f.is_current,
       coalesce(f.rank = b.rank, false) AS is_best
FROM priced_full f LEFT JOIN best b USING (meter_id)"""

FLEET_SAVINGS_BY_TARIFF_SQL = _with(*_PRICE, _RECOMMEND.format(extra="")) + """
SELECT best_tariff, count(*) AS meters, count(current_tariff) AS with_current, sum(saving_total_eur) AS saving_total_eur,
       count(*) FILTER (WHERE saving_total_eur > 0) AS positive, count(*) FILTER (WHERE NOT best_is_current) AS changed
FROM rec WHERE best_tariff IS NOT NULL GROUP BY best_tariff"""

METER_PROFILE_BY_CONTRACT_SQL = _with(*_SCEN) + """
SELECT p.meter_id, k.tariff, CAST(k.power_kva AS INTEGER) AS power_kva, p.peak_kva, k.power_kva - p.peak_kva AS headroom_kva,
       p.peak_kva > k.power_kva AS over_power, p.kwh_hph + p.kwh_hch + p.kwh_hpb + p.kwh_hcb AS kwh_base
FROM profile p LEFT JOIN cur_ok k USING (meter_id)"""

# -- single-power study over the whole enriched table -----------------------------------------

_SINGLE = """
opt AS (
  SELECT max(CASE WHEN tariff = 'BTSUPCU' THEN CAST(mgmt_eur AS DOUBLE) END) AS cu_m,
         max(CASE WHEN tariff = 'BTSUPCU' THEN CAST(metering_eur AS DOUBLE) END) AS cu_c,
         max(CASE WHEN tariff = 'BTSUPCU' THEN CAST(power_rate_hph AS DOUBLE) END) AS cu_r,
         max(CASE WHEN tariff = 'BTSUPCU' THEN CAST(levy AS DOUBLE) END) AS cu_l,
         max(CASE WHEN tariff = 'BTSUPCU' THEN CAST(overrun_eur_h AS DOUBLE) END) AS cu_o,
         max(CASE WHEN tariff = 'BTSUPLU' THEN CAST(mgmt_eur AS DOUBLE) END) AS lu_m,
         max(CASE WHEN tariff = 'BTSUPLU' THEN CAST(metering_eur AS DOUBLE) END) AS lu_c,
         max(CASE WHEN tariff = 'BTSUPLU' THEN CAST(power_rate_hph AS DOUBLE) END) AS lu_r,
         max(CASE WHEN tariff = 'BTSUPLU' THEN CAST(levy AS DOUBLE) END) AS lu_l,
         max(CASE WHEN tariff = 'BTSUPLU' THEN CAST(overrun_eur_h AS DOUBLE) END) AS lu_o
  FROM tariff_rates WHERE valid_from <= DATE '2025-08-01' AND valid_to > DATE '2025-08-01'
),
energy AS (
  SELECT e.meter_id,
         coalesce(sum(CASE WHEN band = 'HPH' THEN watts * step_min END), 0) / 60000.0 AS kwh_hph,
         coalesce(sum(CASE WHEN band = 'HCH' THEN watts * step_min END), 0) / 60000.0 AS kwh_hch,
         coalesce(sum(CASE WHEN band = 'HPB' THEN watts * step_min END), 0) / 60000.0 AS kwh_hpb,
         coalesce(sum(CASE WHEN band = 'HCB' THEN watts * step_min END), 0) / 60000.0 AS kwh_hcb
  FROM enriched_b e GROUP BY e.meter_id
),
energy_cost AS (
  SELECT en.*,
         (kwh_hph * CAST(r1.cents_hph AS DOUBLE) + kwh_hch * CAST(r1.cents_hch AS DOUBLE)
          + kwh_hpb * CAST(r1.cents_hpb AS DOUBLE) + kwh_hcb * CAST(r1.cents_hcb AS DOUBLE)) / 100 AS cu_energy,
         (kwh_hph * CAST(r2.cents_hph AS DOUBLE) + kwh_hch * CAST(r2.cents_hch AS DOUBLE)
          + kwh_hpb * CAST(r2.cents_hpb AS DOUBLE) + kwh_hcb * CAST(r2.cents_hcb AS DOUBLE)) / 100 AS lu_energy
  FROM energy en,
       (SELECT * FROM tariff_rates WHERE tariff = 'BTSUPCU' AND valid_from <= DATE '2025-08-01' AND valid_to > DATE '2025-08-01') r1,
       (SELECT * FROM tariff_rates WHERE tariff = 'BTSUPLU' AND valid_from <= DATE '2025-08-01' AND valid_to > DATE '2025-08-01') r2
),
powers AS (SELECT CAST(range AS INTEGER) AS power_kw FROM range(36, 67)),
fixed AS (
  SELECT power_kw, (cu_m + cu_c + cu_r * power_kw) * (1 + cu_l) AS cu_fixed, (lu_m + lu_c + lu_r * power_kw) * (1 + lu_l) AS lu_fixed
  FROM powers, opt
),
over AS (
  SELECT m.meter_id, p.power_kw,
         coalesce((SELECT sum(step_min) FROM enriched_b e WHERE e.meter_id = m.meter_id AND e.watts > p.power_kw * 1000), 0) / 60.0
           AS overrun_h
  FROM (SELECT DISTINCT meter_id FROM enriched_b) m, powers p
),
grid AS (
  SELECT o.meter_id, o.power_kw, o.overrun_h, f.cu_fixed, f.lu_fixed, ec.cu_energy, ec.lu_energy,
         o.overrun_h * opt.cu_o AS cu_overrun, o.overrun_h * opt.lu_o AS lu_overrun,
         f.cu_fixed + ec.cu_energy + o.overrun_h * opt.cu_o AS cu_total,
         f.lu_fixed + ec.lu_energy + o.overrun_h * opt.lu_o AS lu_total
  FROM over o JOIN fixed f USING (power_kw) JOIN energy_cost ec USING (meter_id), opt
)"""

SINGLE_OVERRUN_HOURS_SQL = _with(_READINGS, _SCHEDULES, _SINGLE) + "\nSELECT meter_id, power_kw, overrun_h FROM over"

ENERGY_COSTS_SQL = _with(_READINGS, _SCHEDULES, _SINGLE) + "\nSELECT * FROM energy_cost"

FIXED_COSTS_SQL = _with(_SINGLE.split("energy AS (")[0].rstrip().rstrip(","), """powers AS (SELECT CAST(range AS INTEGER) AS power_kw FROM range(36, 67)),
fixed AS (
  SELECT power_kw, (cu_m + cu_c + cu_r * power_kw) * (1 + cu_l) AS cu_fixed, (lu_m + lu_c + lu_r * power_kw) * (1 + lu_l) AS lu_fixed
  FROM powers, opt
)""") + "\nSELECT * FROM fixed"

SINGLE_POWER_COST_GRID_SQL = _with(_READINGS, _SCHEDULES, _SINGLE) + "\nSELECT * FROM grid"

COST_GRID_LONG_SQL = _with(_READINGS, _SCHEDULES, _SINGLE) + """
SELECT meter_id, power_kw, 'CU' AS option, cu_total AS cost FROM grid
UNION ALL SELECT meter_id, power_kw, 'LU', lu_total FROM grid"""

SINGLE_POWER_STUDY_SQL = _with(
    _READINGS,
    _SCHEDULES,
    _SINGLE,
    """opt_best AS (
  SELECT meter_id, arg_min(power_kw, (cu_total, power_kw)) AS cu_best_kw, min(cu_total) AS cu_best_eur,
         arg_min(power_kw, (lu_total, power_kw)) AS lu_best_kw, min(lu_total) AS lu_best_eur
  FROM grid GROUP BY meter_id
),
cov AS (
  SELECT meter_id, floor(epoch(max(ts) - min(ts)) / 86400) < 365 AS short_span, count(DISTINCT step_min) > 1 AS mixed_steps
  FROM readings GROUP BY meter_id
)""",
) + """
SELECT b.meter_id, CASE WHEN cu_best_eur < lu_best_eur THEN 'CU' ELSE 'LU' END AS option,
       CASE WHEN cu_best_eur < lu_best_eur THEN cu_best_kw ELSE lu_best_kw END AS power_kw,
       CASE WHEN cu_best_eur < lu_best_eur THEN cu_best_eur ELSE lu_best_eur END AS total_eur,
       cu_best_kw, cu_best_eur, lu_best_kw, lu_best_eur, abs(cu_best_eur - lu_best_eur) AS gap_eur,
       c.short_span, c.mixed_steps
FROM opt_best b LEFT JOIN cov c USING (meter_id)"""

# -- validation and data quality ---------------------------------------------------------------

READING_VALIDATION_SQL = _with(_READINGS) + """
SELECT meter_id, ts, quantity, value, step, received_at, reasons FROM (
  SELECT meter_id, ts_raw AS ts, quantity, value, step, received_at,
         list_sort(list_filter([
           CASE WHEN NOT coalesce(upper(trim(quantity)) = 'PA', false) THEN 'not_active' END,
           CASE WHEN ts_p IS NULL THEN 'bad_ts' END,
           CASE WHEN value IS NULL THEN 'null_value' END,
           CASE WHEN upper(value) = 'NAN' THEN 'nan_value' END,
           CASE WHEN regexp_full_match(value, '-[0-9]+') THEN 'negative_value' END,
           CASE WHEN value IS NOT NULL AND upper(value) <> 'NAN' AND NOT regexp_full_match(value, '-[0-9]+')
                     AND watts_p IS NULL THEN 'bad_value' END,
           CASE WHEN step_p IS NULL OR step_p < 1 THEN 'bad_step' END], lambda x: x IS NOT NULL)) AS reasons
  FROM raw_parsed)
WHERE len(reasons) > 0"""

LOAD_CURVE_CHECK_SQL = """
SELECT true AS required_ok, count(*) AS total_rows,
       count(*) FILTER (WHERE upper(trim(quantity)) = 'PA') AS pa_rows,
       count(DISTINCT CASE WHEN upper(trim(quantity)) = 'PA' THEN meter_id END) AS meters,
       count(*) FILTER (WHERE upper(trim(quantity)) = 'PA') > 0 AS passed
FROM load_curve"""

OFFPEAK_SLOTS_SQL = _with(_SCHEDULES.split("with_tod AS")[0].rstrip().rstrip(",")) + """
SELECT meter_id, CASE WHEN valid THEN list_transform(slots, lambda x: {'start_s': x.s, 'end_s': x.e}) END AS slots, valid
FROM sched"""

_PER_TS = """
per_ts AS (SELECT meter_id, ts, min(step_min) AS step_min FROM readings GROUP BY meter_id, ts),
lagged AS (
  SELECT meter_id, ts, lag(ts) OVER w AS prev_ts, lag(step_min) OVER w AS prev_step
  FROM per_ts WINDOW w AS (PARTITION BY meter_id ORDER BY ts)
),
gaps AS (
  SELECT meter_id, gap_start, gap_end, CAST(floor(epoch(gap_end - gap_start) / 60) AS BIGINT) AS gap_minutes
  FROM (SELECT meter_id, prev_ts + to_minutes(prev_step) AS gap_start, ts AS gap_end FROM lagged WHERE prev_ts IS NOT NULL)
),
completeness AS (
  SELECT meter_id, covered_min, expected_min, covered_min / expected_min * 100 AS completeness_pct,
         CASE WHEN covered_min / expected_min * 100 >= 95 THEN 'ok'
              WHEN covered_min / expected_min * 100 >= 80 THEN 'warning' ELSE 'error' END AS status
  FROM (SELECT meter_id, sum(step_min) AS covered_min,
               CAST(floor(epoch(max(ts) - min(ts)) / 60) AS BIGINT) + arg_max(step_min, ts) AS expected_min
        FROM per_ts GROUP BY meter_id)
)"""

READING_GAPS_SQL = _with(_READINGS, _PER_TS) + "\nSELECT * FROM gaps WHERE gap_minutes > 60"

READING_COMPLETENESS_SQL = _with(_READINGS, _PER_TS) + "\nSELECT * FROM completeness"

_DUPLICATES = """
dup AS (
  SELECT m.meter_id, m.raw_rows, coalesce(v.valid_rows, 0) AS valid_rows, coalesce(d.distinct_readings, 0) AS distinct_readings,
         coalesce(v.valid_rows, 0) - coalesce(d.distinct_readings, 0) AS repeated, coalesce(c.conflicting_ts, 0) AS conflicting_ts
  FROM (SELECT meter_id, count(*) AS raw_rows FROM load_curve GROUP BY meter_id) m
  LEFT JOIN (SELECT meter_id, count(*) AS valid_rows FROM valid_raw GROUP BY meter_id) v USING (meter_id)
  LEFT JOIN (SELECT meter_id, count(*) AS distinct_readings FROM valid GROUP BY meter_id) d USING (meter_id)
  LEFT JOIN (SELECT meter_id, count(*) AS conflicting_ts FROM (
               SELECT meter_id, ts_p FROM valid GROUP BY meter_id, ts_p HAVING count(DISTINCT watts_p) >= 2)
             GROUP BY meter_id) c USING (meter_id)
)"""

DUPLICATE_READING_REPORT_SQL = _with(_READINGS, _DUPLICATES) + "\nSELECT * FROM dup"

_FIRST_RECEIVED = """
first_rx AS (
  SELECT meter_id, CAST(ts_p AS TIMESTAMP) AS ts, watts_p AS watts, step_p AS step_min, watts_p * step_p / 60000.0 AS kwh,
         (watts_p * 11 + 5) // 10 AS peak_va, min(received_at) AS first_received_at
  FROM valid_raw GROUP BY meter_id, ts_raw, quantity, value, step, ts_p, watts_p, step_p
)"""

LATE_READING_REPORT_SQL = _with(_READINGS, _FIRST_RECEIVED) + """
SELECT meter_id, count(*) AS readings, count(*) FILTER (WHERE epoch(first_received_at - ts) / 3600.0 > 72) AS late,
       count(*) FILTER (WHERE epoch(first_received_at - ts) / 3600.0 > 72) * 100.0 / count(*) AS late_pct,
       max(epoch(first_received_at - ts) / 3600.0) AS max_delay_h
FROM first_rx GROUP BY meter_id"""

CURVE_STREAM_INGEST_SQL = _with(_READINGS, _FIRST_RECEIVED) + "\nSELECT * FROM first_rx"

READING_QUALITY_REPORT_SQL = _with(_READINGS, _PER_TS, _DUPLICATES) + """
SELECT m.meter_id, coalesce(i.n, 0) AS invalid_rows, coalesce(d.repeated, 0) AS repeated, coalesce(g.gaps, 0) AS gaps,
       coalesce(g.gap_minutes, 0) AS gap_minutes, c.completeness_pct, coalesce(c.status, 'no_data') AS status,
       coalesce(g.gap_minutes, 0) > c.expected_min * 0.01 AS gap_warning
FROM (SELECT DISTINCT meter_id FROM load_curve) m
LEFT JOIN (SELECT meter_id, count(*) AS n FROM raw_parsed
           WHERE NOT (coalesce(upper(trim(quantity)) = 'PA', false) AND ts_p IS NOT NULL AND watts_p IS NOT NULL
                      AND coalesce(step_p >= 1, false)) GROUP BY meter_id) i USING (meter_id)
LEFT JOIN dup d USING (meter_id)
LEFT JOIN (SELECT meter_id, count(*) AS gaps, sum(gap_minutes) AS gap_minutes FROM gaps WHERE gap_minutes > 60
           GROUP BY meter_id) g USING (meter_id)
LEFT JOIN completeness c USING (meter_id)"""

FLEET_HOURLY_LOAD_SQL = _with(_READINGS) + """
SELECT hour_start, count(*) AS meters, sum(mean_w) / 1000.0 AS fleet_kw FROM (
  SELECT meter_id, date_trunc('hour', ts) AS hour_start, avg(watts) AS mean_w FROM readings GROUP BY meter_id, date_trunc('hour', ts))
GROUP BY hour_start"""

# -- overruns at the current contract ------------------------------------------------------------

_MONTHLY = """
monthly AS (
  SELECT e.meter_id, strftime(e.ts, '%Y-%m') AS month, k.tariff,
         sum(CASE WHEN e.peak_va > 1000 * CASE e.band WHEN 'HPH' THEN k.p_hph WHEN 'HCH' THEN k.p_hch
                                                       WHEN 'HPB' THEN k.p_hpb ELSE k.p_hcb END
                  THEN e.step_min ELSE 0 END) / 60.0 AS overrun_h
  FROM enriched_b e JOIN cur_ok k USING (meter_id)
  GROUP BY e.meter_id, strftime(e.ts, '%Y-%m'), k.tariff
),
monthly_priced AS (
  SELECT m.meter_id, m.month, m.tariff, m.overrun_h, m.overrun_h * CAST(r.overrun_eur_h AS DOUBLE) AS overrun_eur
  FROM monthly m LEFT JOIN tariff_rates r
    ON r.tariff = m.tariff AND r.valid_from <= CAST(m.month || '-01' AS DATE) AND r.valid_to > CAST(m.month || '-01' AS DATE)
)"""

MONTHLY_OVERRUNS_SQL = _with(*_SCEN, _MONTHLY) + "\nSELECT * FROM monthly_priced"

INVOICE_RECONCILIATION_SQL = _with(*_SCEN, _MONTHLY) + """
SELECT i.meter_id, i.month, i.invoices, i.billed_eur, m.overrun_eur AS computed_eur, m.overrun_eur - i.billed_eur AS diff_eur,
       CASE WHEN i.billed_eur IS NULL THEN 'no_bill' WHEN m.overrun_eur IS NULL THEN 'no_data'
            WHEN abs(m.overrun_eur - i.billed_eur) <= 0.05 * abs(i.billed_eur) THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT meter_id, month, count(*) AS invoices, CAST(sum(billed_overrun_eur) AS DOUBLE) AS billed_eur
      FROM invoices GROUP BY meter_id, month) i
LEFT JOIN monthly_priced m USING (meter_id, month)"""

HOURLY_OVERRUNS_SQL = _with(_READINGS) + """
SELECT meter_id, strftime(hr, '%Y-%m') AS month, count(*) AS hours, count(*) FILTER (WHERE mean_w > power_kva * 1000) AS hours_over
FROM (SELECT r.meter_id, date_trunc('hour', r.ts) AS hr, c.power_kva, avg(r.watts) AS mean_w
      FROM readings r JOIN contracts c USING (meter_id) WHERE c.power_kva IS NOT NULL
      GROUP BY r.meter_id, date_trunc('hour', r.ts), c.power_kva)
GROUP BY meter_id, strftime(hr, '%Y-%m')"""

BAND_TOTALS_STREAM_SQL = _with(_READINGS, _SCHEDULES) + """
SELECT meter_id, strftime(ts, '%Y-%m') AS month, band, sum(watts * step_min) / 60000.0 AS kwh,
       max(peak_va) / 1000.0 AS peak_kva, count(*) AS readings
FROM enriched_b GROUP BY meter_id, strftime(ts, '%Y-%m'), band"""

# -- reference data checks --------------------------------------------------------------------------

CONTRACT_VALIDATION_SQL = _with(_SCHEDULES.split("with_tod AS")[0].rstrip().rstrip(",")) + """
SELECT meter_id, tariff_clean, reasons FROM (
  SELECT c.meter_id, upper(trim(c.tariff)) AS tariff_clean,
         list_sort(list_filter([
           CASE WHEN NOT coalesce(upper(trim(c.tariff)) IN ('BTSUPCU', 'BTSUPLU', 'BTINFCU4', 'BTINFMU4', 'BTINFLU'), false)
                THEN 'unknown_tariff' END,
           CASE WHEN (upper(trim(c.tariff)) IN ('BTINFCU4', 'BTINFMU4', 'BTINFLU') AND c.power_kva IS NULL)
                  OR (upper(trim(c.tariff)) IN ('BTSUPCU', 'BTSUPLU')
                      AND (c.p_hph IS NULL OR c.p_hch IS NULL OR c.p_hpb IS NULL OR c.p_hcb IS NULL)) THEN 'missing_power' END,
           CASE WHEN upper(trim(c.tariff)) IN ('BTSUPCU', 'BTSUPLU') AND c.p_hph IS NOT NULL AND c.p_hch IS NOT NULL
                     AND c.p_hpb IS NOT NULL AND c.p_hcb IS NOT NULL
                     AND NOT (c.p_hph <= c.p_hch AND c.p_hch <= c.p_hpb AND c.p_hpb <= c.p_hcb) THEN 'powers_out_of_order' END,
           CASE WHEN upper(trim(c.tariff)) IN ('BTSUPCU', 'BTSUPLU') AND c.p_hph < 36 THEN 'below_floor' END,
           CASE WHEN NOT s.valid THEN 'bad_schedule' END], lambda x: x IS NOT NULL)) AS reasons
  FROM contracts c JOIN sched s USING (meter_id))
WHERE len(reasons) > 0"""

RATE_COVERAGE_SQL = """
SELECT r.tariff, r.periods,
       count(*) FILTER (WHERE n = 0) AS gap_days, count(*) FILTER (WHERE n >= 2) AS overlap_days,
       count(*) FILTER (WHERE n = 0) = 0 AND count(*) FILTER (WHERE n >= 2) = 0 AND bool_and(r.ranges_ok) AS ok
FROM (SELECT tariff, count(*) AS periods, bool_and(valid_from < valid_to) AS ranges_ok FROM tariff_rates GROUP BY tariff) r
JOIN (SELECT t.tariff, d.d, (SELECT count(*) FROM tariff_rates x WHERE x.tariff = t.tariff AND x.valid_from <= d.d
                                                                  AND x.valid_to > d.d) AS n
      FROM (SELECT DISTINCT tariff FROM tariff_rates) t,
           (SELECT CAST(unnest(generate_series(DATE '2024-08-01', DATE '2026-07-31', INTERVAL 1 DAY)) AS DATE) AS d) d) c
  USING (tariff)
GROUP BY r.tariff, r.periods"""

# -- exhaustive search and the recommendation table ------------------------------------------------------

_EXHAUSTIVE = """
bounds AS (
  SELECT meter_id, greatest(36, p_hph - 2) AS lo1, p_hph + 2 AS hi1, greatest(36, p_hch - 2) AS lo2, p_hch + 2 AS hi2,
         greatest(36, p_hpb - 2) AS lo3, p_hpb + 2 AS hi3, greatest(36, p_hcb - 2) AS lo4, p_hcb + 2 AS hi4
  FROM cascaded
),
ex1 AS (SELECT *, unnest(range(lo1, hi1 + 1)) AS a FROM bounds),
ex2 AS (SELECT *, unnest(range(greatest(a, lo2), hi2 + 1)) AS bb FROM ex1),
ex3 AS (SELECT *, unnest(range(greatest(bb, lo3), hi3 + 1)) AS c FROM ex2),
ex4 AS (SELECT *, unnest(range(greatest(c, lo4), hi4 + 1)) AS d FROM ex3),
ex AS (
  SELECT e.meter_id, CAST(a AS INTEGER) AS p_hph, CAST(bb AS INTEGER) AS p_hch, CAST(c AS INTEGER) AS p_hpb,
         CAST(d AS INTEGER) AS p_hcb, t.tariff
  FROM ex4 e, (SELECT * FROM (VALUES ('BTSUPCU'), ('BTSUPLU')) v(tariff)) t
),
ex_scen AS (
  SELECT e.meter_id, 'exhaustive' AS origin, e.tariff, e.p_hcb AS power_kva, e.p_hph, e.p_hch, e.p_hpb, e.p_hcb,
         NULL::INTEGER AS iteration,
         coalesce(k.tariff = e.tariff AND k.p_hph = e.p_hph AND k.p_hch = e.p_hch AND k.p_hpb = e.p_hpb
                  AND k.p_hcb = e.p_hcb, false) AS is_current
  FROM ex e LEFT JOIN cur_ok k USING (meter_id)
)"""

EXHAUSTIVE_SCENARIOS_SQL = _with(*_SCEN, _EXHAUSTIVE) + f"\nSELECT {_SCEN_COLS} FROM ex_scen"

EXHAUSTIVE_CONTRACT_SEARCH_SQL = _with(
    *_PRICE,
    _EXHAUSTIVE,
    """ex_over AS (
  SELECT t.meter_id, t.tariff, t.p_hph, t.p_hch, t.p_hpb, t.p_hcb,
         coalesce(sum(CASE WHEN (r.band = 'HPH' AND r.peak_va > t.p_hph * 1000) OR (r.band = 'HCH' AND r.peak_va > t.p_hch * 1000)
                             OR (r.band = 'HPB' AND r.peak_va > t.p_hpb * 1000) OR (r.band = 'HCB' AND r.peak_va > t.p_hcb * 1000)
                           THEN r.step_min END), 0) / 60.0 AS overrun_h
  FROM ex_scen t LEFT JOIN tr r USING (meter_id)
  GROUP BY t.meter_id, t.tariff, t.p_hph, t.p_hch, t.p_hpb, t.p_hcb
),
ex_priced AS (
  SELECT o.*, (CAST(r.mgmt_eur AS DOUBLE) + CAST(r.metering_eur AS DOUBLE)
          + CAST(r.power_rate_hph AS DOUBLE) * o.p_hph + CAST(r.power_rate_hch AS DOUBLE) * (o.p_hch - o.p_hph)
          + CAST(r.power_rate_hpb AS DOUBLE) * (o.p_hpb - o.p_hch) + CAST(r.power_rate_hcb AS DOUBLE) * (o.p_hcb - o.p_hpb))
          * (1 + CAST(r.levy AS DOUBLE))
         + (p.kwh_hph * CAST(r.cents_hph AS DOUBLE) + p.kwh_hch * CAST(r.cents_hch AS DOUBLE)
            + p.kwh_hpb * CAST(r.cents_hpb AS DOUBLE) + p.kwh_hcb * CAST(r.cents_hcb AS DOUBLE)) / 100
         + o.overrun_h * CAST(r.overrun_eur_h AS DOUBLE) AS total_eur
  FROM ex_over o JOIN profile p USING (meter_id) JOIN rates r USING (tariff)
)""",
) + """
SELECT e.meter_id, e.tuples, e.tariff, e.p_hph, e.p_hch, e.p_hpb, e.p_hcb, e.total_eur, l.ladder_best_eur,
       l.ladder_best_eur - e.total_eur AS gain_eur
FROM (SELECT meter_id, count(*) AS tuples,
             arg_min(tariff, (total_eur, p_hph, p_hch, p_hpb, p_hcb, tariff)) AS tariff,
             arg_min(p_hph, (total_eur, p_hph, p_hch, p_hpb, p_hcb, tariff)) AS p_hph,
             arg_min(p_hch, (total_eur, p_hph, p_hch, p_hpb, p_hcb, tariff)) AS p_hch,
             arg_min(p_hpb, (total_eur, p_hph, p_hch, p_hpb, p_hcb, tariff)) AS p_hpb,
             arg_min(p_hcb, (total_eur, p_hph, p_hch, p_hpb, p_hcb, tariff)) AS p_hcb,
             min(total_eur) AS total_eur
      FROM ex_priced GROUP BY meter_id) e
LEFT JOIN (SELECT meter_id, min(total_eur) AS ladder_best_eur FROM priced_full WHERE origin = 'ladder' GROUP BY meter_id) l
  USING (meter_id)"""

RECOMMENDATION_UPSERT_SQL = _with(*_PRICE, _RECOMMEND.format(extra="")) + (
    "\nSELECT rec.*, (SELECT mx FROM win) AS run_as_of FROM rec"
)

# -- notices and customers ------------------------------------------------------------------------------

_NOTICES = """
nf AS (
  SELECT CASE WHEN contains(source_file, 'M-6') THEN 'M-6' ELSE 'M-2' END AS feed, source_file,
         CASE WHEN regexp_matches(source_file, '[0-9]{14}\\.csv$') THEN regexp_extract(source_file, '([0-9]{14})\\.csv$', 1)
              ELSE '00000000000000' END AS source_stamp,
         row_no,
         CASE WHEN regexp_full_match(trim(prm), '[0-9]+') AND length(trim(prm)) < 14 THEN lpad(trim(prm), 14, '0')
              ELSE trim(prm) END AS meter_id,
         CASE WHEN regexp_full_match(date_bascule, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_bascule AS DATE) END
           AS switch_date,
         segment, supplier_code, old_tariff, new_tariff, new_power_kva, reason, comment
  FROM notices
  WHERE starts_with(source_file, 'ENEDIS_') AND ends_with(source_file, '.csv')
    AND (contains(source_file, 'M-2') OR contains(source_file, 'M-6'))
),
cust AS (
  SELECT CASE WHEN regexp_full_match(trim(prm), '[0-9]+') AND length(trim(prm)) < 14 THEN lpad(trim(prm), 14, '0')
              ELSE trim(prm) END AS meter_id,
         account_id, holder_name, address, city, postcode, segment, added_on
  FROM customer_base
),
match_m2 AS (
  SELECT c.*, n.source_file, n.source_stamp, n.row_no, n.switch_date, n.segment AS notice_segment, n.supplier_code,
         n.old_tariff, n.new_tariff, n.new_power_kva, n.reason, n.comment
  FROM cust c LEFT JOIN (SELECT * FROM nf WHERE feed = 'M-2') n USING (meter_id)
),
match_m6 AS (
  SELECT c.*, n.source_file, n.source_stamp, n.row_no, n.switch_date, n.segment AS notice_segment, n.supplier_code,
         n.old_tariff, n.new_tariff, n.new_power_kva, n.reason, n.comment
  FROM cust c LEFT JOIN (SELECT * FROM nf WHERE feed = 'M-6') n USING (meter_id)
),
with_month AS (SELECT *, strftime(switch_date, '%Y-%m') AS month FROM match_m2 WHERE switch_date IS NOT NULL),
latest AS (
  SELECT meter_id, account_id, holder_name, address, city, postcode, segment, added_on, switch_date, notice_segment,
         supplier_code, old_tariff, new_tariff, new_power_kva, reason, comment
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY source_file IS NOT NULL DESC,
          source_stamp DESC NULLS LAST, source_file DESC NULLS LAST, switch_date DESC NULLS LAST, row_no DESC NULLS LAST,
          account_id DESC NULLS LAST, holder_name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
          postcode DESC NULLS LAST, segment DESC NULLS LAST, added_on DESC NULLS LAST, notice_segment DESC NULLS LAST,
          supplier_code DESC NULLS LAST, old_tariff DESC NULLS LAST, new_tariff DESC NULLS LAST,
          new_power_kva DESC NULLS LAST, reason DESC NULLS LAST, comment DESC NULLS LAST) AS rn
        FROM match_m6)
  WHERE rn = 1
)"""

NOTICE_FILES_SQL = _with(_NOTICES) + "\nSELECT * FROM nf"
M6_NOTICE_UNION_SQL = _with(_NOTICES) + "\nSELECT * FROM nf WHERE feed = 'M-6'"
CUSTOMER_BASE_LOAD_SQL = _with(_NOTICES) + "\nSELECT * FROM cust"
CUSTOMER_NOTICE_MATCH_SQL = _with(_NOTICES) + "\nSELECT * FROM match_m2"
NOTICES_WITH_MONTH_SQL = _with(_NOTICES) + "\nSELECT * FROM with_month"
M2_MONTHLY_EXPORT_SQL = NOTICES_WITH_MONTH_SQL
MONTHLY_NOTICE_COUNTS_SQL = _with(_NOTICES) + "\nSELECT month, count(*) AS row_count FROM with_month GROUP BY month"
LATEST_NOTICE_SQL = _with(_NOTICES) + "\nSELECT * FROM latest"
M6_CONSOLIDATION_SQL = LATEST_NOTICE_SQL

SWITCHOVER_FOLLOW_UP_SQL = _with(_NOTICES) + """,
announced AS (
  SELECT meter_id, switch_date AS announced_date FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id
                                 ORDER BY source_stamp DESC, source_file DESC, switch_date DESC, row_no DESC) AS rn
    FROM match_m6 WHERE switch_date IS NOT NULL)
  WHERE rn = 1
),
confirmed AS (SELECT DISTINCT meter_id, switch_date FROM with_month),
per_meter AS (
  SELECT meter_id, any_value(announced_date) AS announced_date,
         coalesce(list_sort(list(switch_date) FILTER (switch_date IS NOT NULL)), []) AS confirmed_dates,
         arg_min(switch_date - announced_date, 2 * abs(switch_date - announced_date) - CAST(switch_date > announced_date AS INTEGER)) AS shift
  FROM announced FULL JOIN confirmed USING (meter_id) GROUP BY meter_id
),
told AS (
  SELECT *, CASE WHEN announced_date IS NULL THEN 'unannounced' WHEN len(confirmed_dates) = 0 THEN 'unconfirmed'
                 WHEN list_contains(confirmed_dates, announced_date) THEN 'confirmed' ELSE 'moved' END AS status
  FROM per_meter
)
SELECT meter_id, announced_date, confirmed_dates, status, CASE WHEN status = 'moved' THEN CAST(shift AS INTEGER) END AS shift_days
FROM told"""

LATEST_NOTICE_UPSERT_SQL = _with(_NOTICES) + """
SELECT meter_id, source_file, source_stamp, row_no, switch_date, segment, supplier_code, old_tariff, new_tariff,
       new_power_kva, reason, comment
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY source_stamp DESC, source_file DESC,
        switch_date DESC NULLS LAST, row_no DESC, segment DESC NULLS LAST, supplier_code DESC NULLS LAST,
        old_tariff DESC NULLS LAST, new_tariff DESC NULLS LAST, new_power_kva DESC NULLS LAST, reason DESC NULLS LAST,
        comment DESC NULLS LAST) AS rn
      FROM nf WHERE feed = 'M-6')
WHERE rn = 1"""

NOTICE_AUDIT_SQL = _with(_NOTICES) + """
SELECT f.feed, f.files, f.notice_rows, f.notice_meters, c.customer_rows, c.customer_meters, j.joined_rows, j.matched_rows,
       k.kept_rows, j.joined_rows - k.kept_rows AS removed,
       CASE WHEN j.joined_rows > 0 THEN (j.joined_rows - k.kept_rows) * 100.0 / j.joined_rows END AS removed_pct
FROM (SELECT feed, count(DISTINCT source_file) AS files, count(*) AS notice_rows, count(DISTINCT meter_id) AS notice_meters
      FROM (SELECT * FROM nf UNION ALL SELECT * FROM nf WHERE false) GROUP BY feed
      UNION ALL SELECT f2, 0, 0, 0 FROM (VALUES ('M-2'), ('M-6')) v(f2) WHERE f2 NOT IN (SELECT feed FROM nf)) f
JOIN (SELECT 'M-2' AS feed, count(*) AS joined_rows, count(source_file) AS matched_rows FROM match_m2
      UNION ALL SELECT 'M-6', count(*), count(source_file) FROM match_m6) j USING (feed)
JOIN (SELECT 'M-2' AS feed, count(*) AS kept_rows FROM with_month UNION ALL SELECT 'M-6', count(*) FROM latest) k USING (feed),
     (SELECT count(*) AS customer_rows, count(DISTINCT meter_id) AS customer_meters FROM cust) c"""

NOTICE_REJECTS_SQL = _with(_NOTICES) + """
SELECT feed, source_file, row_no, prm, date_bascule, reasons FROM (
  SELECT CASE WHEN contains(source_file, 'M-6') THEN 'M-6' ELSE 'M-2' END AS feed, source_file, row_no, prm, date_bascule,
         list_sort(list_filter([
           CASE WHEN NOT coalesce(regexp_full_match(
                  CASE WHEN regexp_full_match(trim(prm), '[0-9]+') AND length(trim(prm)) < 14 THEN lpad(trim(prm), 14, '0')
                       ELSE trim(prm) END, '[0-9]{14}'), false) THEN 'bad_meter_id' END,
           CASE WHEN date_bascule IS NULL OR trim(date_bascule) = '' THEN 'null_date' END,
           CASE WHEN NOT (date_bascule IS NULL OR trim(date_bascule) = '')
                     AND NOT coalesce(regexp_full_match(date_bascule, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                      AND TRY_CAST(date_bascule AS DATE) IS NOT NULL, false) THEN 'bad_date' END,
           CASE WHEN contains(source_file, 'M-6') AND NOT regexp_matches(source_file, '[0-9]{14}\\.csv$') THEN 'no_stamp' END],
           lambda x: x IS NOT NULL)) AS reasons
  FROM notices
  WHERE starts_with(source_file, 'ENEDIS_') AND ends_with(source_file, '.csv')
    AND (contains(source_file, 'M-2') OR contains(source_file, 'M-6')))
WHERE len(reasons) > 0"""

APPROX_ACTIVE_METERS_BY_MONTH_SQL = _with(_READINGS, _NOTICES) + """
SELECT coalesce(r.month, n.month) AS month, coalesce(r.c, 0) AS reporting_meters, coalesce(n.c, 0) AS noticed_meters
FROM (SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT meter_id) AS c FROM readings GROUP BY 1) r
FULL JOIN (SELECT strftime(switch_date, '%Y-%m') AS month, count(DISTINCT meter_id) AS c FROM nf
           WHERE switch_date IS NOT NULL GROUP BY 1) n USING (month)"""

# -- archives -------------------------------------------------------------------------------------------

PENDING_ARCHIVES_SQL = """
SELECT archive_name, expected_csv FROM (
  SELECT archive_name,
         'ENEDIS_' || regexp_replace(regexp_replace(archive_name, '\\.zip$', '.csv'), '^.*?-ENEDIS_', '') AS expected_csv
  FROM notice_archives)
WHERE expected_csv NOT IN (SELECT file_name FROM extracted_files)"""
