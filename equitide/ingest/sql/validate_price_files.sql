-- uses: price_verdicts
SELECT * FROM price_verdicts
