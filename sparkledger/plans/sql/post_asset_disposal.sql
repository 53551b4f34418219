-- Disposal lines of the accepted asset sales.
SELECT * FROM ({{asset_sale_lines}})
