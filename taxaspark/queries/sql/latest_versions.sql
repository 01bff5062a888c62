-- uses: feed_rows
SELECT * FROM feed_rows QUALIFY row_number() OVER (PARTITION BY gbifid ORDER BY lastinterpreted DESC) = 1
