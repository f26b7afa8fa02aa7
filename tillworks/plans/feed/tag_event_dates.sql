SELECT line_id, matched_text,
       CASE WHEN matched_text IS NULL THEN 'no_match'
            WHEN strpos(matched_text, '-') < 5 THEN 'short_year'
            WHEN dt IS NULL THEN 'impossible'
            ELSE 'dated' END AS outcome,
       dt, epoch_ms(dt::DATE) AS day_millis
FROM feed
