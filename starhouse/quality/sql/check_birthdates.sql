SELECT cid, raw_bdate AS raw_birthdate,
    if(raw_bdate < DATE '1900-01-01', 'too_old', 'future') AS problem, bdate AS clean_birthdate
FROM tidied_demographics
WHERE raw_bdate NOT BETWEEN DATE '1900-01-01' AND DATE '2026-01-01'
