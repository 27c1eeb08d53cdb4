-- Level-2 zones with their level-1 and level-0 parent codes.
SELECT z2.place_code AS adm2, z2.parent_code AS adm1, z1.parent_code AS adm0, z2.name
FROM zones z2 LEFT JOIN zones z1 ON z1.place_code = z2.parent_code AND z1.admin_level = 1
WHERE z2.admin_level = 2
