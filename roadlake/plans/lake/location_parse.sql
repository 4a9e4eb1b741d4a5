-- uses: lake_rows, places
SELECT feed, id, location, latitude, longitude FROM lake_rows LEFT JOIN places USING (location) WHERE feed != 'gps'
