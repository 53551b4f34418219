-- Counterparty names with Turkish letters folded to ASCII.
SELECT seq, coalesce(translate(name, 'İığĞüÜşŞöÖçÇ', 'IigGuUsSoOcC'), '') AS name_folded FROM counterparty_changes
