-- Surrogate key to document link of the stored recipient state.
SELECT nk, hash_dc, dws_job, insert_date FROM receiver_mirror
