SELECT * EXCLUDE (numbers), numbers[1] AS lat, numbers[2] AS lon, numbers[3] AS uncertainty
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
        FOR t IN [decimallatitude, decimallongitude, coordinateuncertaintyinmeters]] AS numbers
    FROM raw_occurrences
)
