-- uses: feature_values
SELECT index_code, feature, count(*) AS row_count,
       if(count(*) >= 3 AND max(x) - min(x) >= 1e-9
                        AND max(target_return) - min(target_return) >= 1e-9,
          corr(x, target_return), NULL) AS correlation
FROM feature_values GROUP BY index_code, feature
