FROM ${home_sales} WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
