WITH RECURSIVE banks AS (
    SELECT bank, min(period) AS first_period, max(period) AS last_period
    FROM history_rows WHERE bank IS NOT NULL AND period IS NOT NULL GROUP BY bank
),
local_names AS (
    SELECT DISTINCT bank, country, local_bank_name FROM history_rows
    WHERE bank IS NOT NULL AND period IS NOT NULL AND local_bank_name <> '-'
),
reached (bank, other) AS (
    SELECT bank, bank FROM banks
    UNION
    SELECT r.bank, b.bank
    FROM reached r JOIN local_names a ON a.bank = r.other JOIN local_names b USING (country, local_bank_name)
)
SELECT own.bank, first(o.bank ORDER BY o.last_period DESC, o.bank) AS current_name, count(*) AS group_size,
    own.first_period, own.last_period
FROM banks own JOIN reached r ON r.bank = own.bank JOIN banks o ON o.bank = r.other
GROUP BY own.bank, own.first_period, own.last_period
