-- Live stored recipients without a live stored payment.
SELECT nk, hash, hash_dc, insert_date FROM receiver_mirror m
WHERE deleted_flag = 'N' AND NOT EXISTS (
  SELECT 1 FROM registry_mirror r WHERE r.deleted_flag = 'N' AND r.hash_dc = m.hash_dc)
