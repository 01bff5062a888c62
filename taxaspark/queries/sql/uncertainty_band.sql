-- uses: lenient_double
SELECT * FROM lenient_double WHERE coordinateuncertaintyinmeters BETWEEN 1000 AND 5000
