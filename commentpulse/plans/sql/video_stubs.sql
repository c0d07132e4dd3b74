-- One placeholder record per watched video id.
SELECT DISTINCT video_id, 'Video Title' AS title, 'Video Description' AS description
FROM video_details
WHERE video_id IS NOT NULL
