SELECT id, location, office_code IS NOT NULL AS office_known, office_city, territory,
       utc_offset_minutes, address.city = office_city AS lives_in_office_city
FROM clean LEFT JOIN offices ON location = office_code
