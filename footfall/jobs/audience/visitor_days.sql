-- uses: local_hits
SELECT DISTINCT date, view_name, user_id, device FROM local_hits
