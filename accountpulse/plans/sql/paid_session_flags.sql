-- Each distinct session: local date, paid before local midnight of 2026-12-15, and paid B2B.
SELECT DISTINCT event_id, CAST(timezone('America/Sao_Paulo', day) AS DATE) AS local_date,
       coalesce(status = 'paid' AND day < TIMESTAMPTZ '2026-12-15 03:00:00+00', false) AS paid,
       coalesce(status = 'paid' AND day < TIMESTAMPTZ '2026-12-15 03:00:00+00' AND b2_type = 'B2B', false) AS paid_b2b
FROM sessions WHERE event_id IS NOT NULL
