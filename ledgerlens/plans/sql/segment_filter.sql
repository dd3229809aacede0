-- Reference result of segment_filter, appended to book_models.sql.
SELECT m.* FROM metrics m
WHERE (m.risk_tolerance IN ('Low', 'High')
       OR NOT EXISTS (SELECT 1 FROM options o WHERE o.dimension = 'risk_tolerance'
                      AND o.value NOT IN ('Low', 'High')))
  AND (m.region IN ('Northmere', 'Kettle''s Reach')
       OR NOT EXISTS (SELECT 1 FROM options o WHERE o.dimension = 'region'
                      AND o.value NOT IN ('Northmere', 'Kettle''s Reach')))
