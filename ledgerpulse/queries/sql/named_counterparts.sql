-- The counterpart tokens that are not blank. No-break spaces are not white space.
SELECT DISTINCT counterpart FROM bank_transactions
WHERE regexp_matches(counterpart, '[^\p{Z}\x09-\x0D\x1C-\x1F]|[\x{A0}\x{2007}\x{202F}]')
