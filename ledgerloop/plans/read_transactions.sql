-- Typed transaction rows parsed from the raw lines of every readable upload.
SELECT l.upload_id, l.line_no,
       CASE WHEN step IS NOT NULL AND step NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') AND regexp_full_match(step, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*') AND NOT isinf(TRY_CAST(trim(step) AS DOUBLE)) THEN TRY_CAST(trim(step) AS DOUBLE) END AS step,
       CASE WHEN type IS NOT NULL AND type NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') THEN type END AS type,
       CASE WHEN amount IS NOT NULL AND amount NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') AND regexp_full_match(amount, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*') AND NOT isinf(TRY_CAST(trim(amount) AS DOUBLE)) THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amount,
       CASE WHEN nameOrig IS NOT NULL AND nameOrig NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') THEN nameOrig END AS nameOrig,
       CASE WHEN oldbalanceOrg IS NOT NULL AND oldbalanceOrg NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') AND regexp_full_match(oldbalanceOrg, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*') AND NOT isinf(TRY_CAST(trim(oldbalanceOrg) AS DOUBLE)) THEN TRY_CAST(trim(oldbalanceOrg) AS DOUBLE) END AS oldbalanceOrg,
       CASE WHEN newbalanceOrig IS NOT NULL AND newbalanceOrig NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') AND regexp_full_match(newbalanceOrig, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*') AND NOT isinf(TRY_CAST(trim(newbalanceOrig) AS DOUBLE)) THEN TRY_CAST(trim(newbalanceOrig) AS DOUBLE) END AS newbalanceOrig,
       CASE WHEN nameDest IS NOT NULL AND nameDest NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') THEN nameDest END AS nameDest,
       CASE WHEN oldbalanceDest IS NOT NULL AND oldbalanceDest NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') AND regexp_full_match(oldbalanceDest, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*') AND NOT isinf(TRY_CAST(trim(oldbalanceDest) AS DOUBLE)) THEN TRY_CAST(trim(oldbalanceDest) AS DOUBLE) END AS oldbalanceDest,
       CASE WHEN newbalanceDest IS NOT NULL AND newbalanceDest NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') AND regexp_full_match(newbalanceDest, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*') AND NOT isinf(TRY_CAST(trim(newbalanceDest) AS DOUBLE)) THEN TRY_CAST(trim(newbalanceDest) AS DOUBLE) END AS newbalanceDest,
       CASE WHEN isFraud IS NOT NULL AND isFraud NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') AND regexp_full_match(isFraud, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*') AND TRY_CAST(trim(isFraud) AS DOUBLE) IN (0, 1) THEN CAST(TRY_CAST(trim(isFraud) AS DOUBLE) AS INTEGER) END AS isFraud,
       CASE WHEN isFlaggedFraud IS NOT NULL AND isFlaggedFraud NOT IN ('', 'NaN', 'NULL', 'n/a', 'NA', '#N/A', 'None', 'nan', 'null', '<NA>') AND regexp_full_match(isFlaggedFraud, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*') AND TRY_CAST(trim(isFlaggedFraud) AS DOUBLE) IN (0, 1) THEN CAST(TRY_CAST(trim(isFlaggedFraud) AS DOUBLE) AS INTEGER) END AS isFlaggedFraud
FROM upload_lines l JOIN uploads u ON u.upload_id = l.upload_id
WHERE u.header IS NOT NULL
