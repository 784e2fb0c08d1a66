-- The buckets of delay: above the lower number of days, up to and including the upper one.
FROM (VALUES ('On Time', 1, -100, 0),
             ('1-3 Days', 2, 0, 3),
             ('4-7 Days', 3, 3, 7),
             ('8-30 Days', 4, 7, 30),
             ('30+ Days', 5, 30, 2147483647)) AS buckets(delay_bucket, bucket_order, above, up_to)
