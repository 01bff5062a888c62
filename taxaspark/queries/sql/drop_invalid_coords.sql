-- uses: lenient_double
SELECT * FROM lenient_double WHERE abs(decimallatitude) <= 90 AND abs(decimallongitude) <= 180
