-- Every export line with its date read in any of the accepted forms.
SELECT *,
    CASE WHEN regexp_full_match(
            invoice_date,
            ' *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4})(( +|T)\d\d?:\d\d?(:\d\d?(\.\d+)?)?)? *')
            AND NOT regexp_matches(invoice_date, '(^ *|/)0000')
        THEN try_strptime(
            replace(split_part(trim(invoice_date), '.', 1), 'T', ' '),
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d',
             '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y'])
    END AS invoice_time
FROM $export
