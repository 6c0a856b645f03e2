SELECT code FROM stores WHERE contains(subfrmt, 'Даркстор') AND open_dt IS NOT NULL AND close_dt IS NULL
