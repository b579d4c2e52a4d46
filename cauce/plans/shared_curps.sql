-- CURPs (trimmed, upper-cased, non-empty) held by two or more current prospect ids.
WITH c AS (
  SELECT DISTINCT upper(regexp_replace(curpProspecto, '^\s+|\s+$', '', 'g')) AS curp, id_prospecto
  FROM current_prospects WHERE curpProspecto IS NOT NULL)
SELECT curp, count(*) AS prospects, list_sort(list(id_prospecto)) AS prospect_ids
FROM c WHERE curp <> '' GROUP BY curp HAVING count(*) >= 2
