SELECT date_month FROM calendar
