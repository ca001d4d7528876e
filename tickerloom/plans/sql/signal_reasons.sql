SELECT ticker, date, array_to_string(tags[1:3], ' + ') AS signal, len(matched)::INT AS n_tags
FROM bar_tags
