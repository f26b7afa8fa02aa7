SELECT purchases.*, seconds AS epoch_seconds, offset_minutes,
       strftime(make_timestamp(seconds * 1000000), '%Y-%m-%d %H:%M:%S+0000') AS utc_text
FROM purchases LEFT JOIN times USING (purchase_dt)
