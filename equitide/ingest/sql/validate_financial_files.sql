-- uses: statement_verdicts
SELECT * FROM statement_verdicts
