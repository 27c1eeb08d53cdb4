-- Level-2 zones of crop group 3 with their season label as stored.
SELECT place_code, country, crop_group, crop_season FROM zones WHERE admin_level = 2 AND crop_group = 3
