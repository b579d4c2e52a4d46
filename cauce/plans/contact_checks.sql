-- Normalised and validated CURP, phone and e-mail of each current prospect.
WITH n AS (
  SELECT id_prospecto,
    CASE WHEN curpProspecto <> '' THEN upper(regexp_replace(curpProspecto, '^\s+|\s+$', '', 'g')) END AS curp_norm,
    CASE WHEN telefono <> '' THEN
      CASE WHEN length(regexp_replace(telefono, '[^0-9]', '', 'g')) = 12
                AND starts_with(regexp_replace(telefono, '[^0-9]', '', 'g'), '52')
           THEN substr(regexp_replace(telefono, '[^0-9]', '', 'g'), 3)
           ELSE regexp_replace(telefono, '[^0-9]', '', 'g') END END AS phone_norm,
    CASE WHEN correo <> '' THEN lower(regexp_replace(correo, '^\s+|\s+$', '', 'g')) END AS email_norm
  FROM current_prospects)
SELECT id_prospecto,
  curp_norm, coalesce(regexp_full_match(curp_norm, '[A-Z]{4}[0-9]{6}[HM][A-Z]{5}[A-Z0-9]{2}'), false) AS curp_valid,
  phone_norm, coalesce(regexp_full_match(phone_norm, '[0-9]{10}'), false) AS phone_valid,
  email_norm, coalesce(regexp_full_match(email_norm, '[^@]+@[^@]+[.][^@]+', 's')
                       AND NOT contains(email_norm, ' '), false) AS email_valid
FROM n
