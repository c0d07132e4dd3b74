-- Video lookups whose first item names a non-empty active live chat id.
SELECT poll_id, video_id, fetched_at,
       items[1].liveStreamingDetails.activeLiveChatId AS live_chat_id
FROM video_details
WHERE items[1].liveStreamingDetails.activeLiveChatId IS NOT NULL
  AND length(items[1].liveStreamingDetails.activeLiveChatId) > 0
