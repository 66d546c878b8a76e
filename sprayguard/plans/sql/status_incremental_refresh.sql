-- uses: protection_status
-- The refreshed table ends equal to the status computed over all input at once.
SELECT * FROM protection_status
