-- Per barcode, the sorted distinct non-null categories over both columns and all feeds.
SELECT barcode, list_sort(list_distinct(list_filter(flatten(list([category_1, category_2])), lambda x: x IS NOT NULL)))
       AS categories
FROM product_feed GROUP BY barcode
