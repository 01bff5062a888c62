-- uses: lenient_double
SELECT * FROM lenient_double WHERE abs(decimallatitude) + abs(decimallongitude) > 0
