-- uses: retention_long
SELECT * FROM retention_long
